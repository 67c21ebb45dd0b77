-- uses: claims_upsert staged_deliveries claim_scrub answered_claims
WITH sound AS (
    SELECT payer_id, department_id, cpt_code, icd10_code, billed_amount, is_denied,
           avg(is_denied::INTEGER) OVER (PARTITION BY payer_id) AS payer_denial_rate
    FROM claims_upsert
    SEMI JOIN staged_deliveries USING (claim_id, received_at)
    ANTI JOIN claim_scrub USING (claim_id)
    JOIN answered_claims USING (claim_id)
)
SELECT payer_id, attribute_name, attribute_value, count(*) AS claims, count(*) FILTER (is_denied) AS denied_claims,
       coalesce(sum(billed_amount::DECIMAL(18, 2)) FILTER (is_denied), 0)::DOUBLE AS denied_dollars,
       denied_claims / claims AS denial_rate,
       (denial_rate + 4.5 / claims - 3 * sqrt(denial_rate * (1 - denial_rate) / claims + 2.25 / claims / claims))
           / (1 + 9 / claims) AS lowest_plausible_rate,
       payer_denial_rate
FROM sound UNPIVOT (attribute_value FOR attribute_name IN (department_id, cpt_code, icd10_code))
GROUP BY payer_id, attribute_name, attribute_value, payer_denial_rate
HAVING denied_claims >= 3 AND lowest_plausible_rate > payer_denial_rate
