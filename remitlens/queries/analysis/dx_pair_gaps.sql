-- uses: claims_upsert answered_claims
SELECT cpt_code, icd10_code, count(*) AS claims, count(*) FILTER (is_denied) AS denied_claims,
       count(DISTINCT payer_id) FILTER (NOT is_denied) AS accepting_payers
FROM claims_upsert JOIN ref_procedures USING (cpt_code) JOIN answered_claims USING (claim_id)
WHERE icd10_code IS NOT NULL AND NOT list_contains(valid_dx, icd10_code)
GROUP BY ALL
HAVING claims >= 3 AND 2 * denied_claims < claims
