-- uses: claims_upsert
WITH RECURSIVE links AS (
    SELECT a.claim_id, b.claim_id AS relative
    FROM claims_upsert a JOIN claims_upsert b USING (patient_id, payer_id, cpt_code)
    WHERE a.service_date::DATE = b.service_date::DATE
    UNION
    SELECT a.claim_id, b.claim_id
    FROM claims_upsert a JOIN claims_upsert b USING (auth_number, payer_id, cpt_code, billed_amount)
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.claim_id, links.relative FROM reachable JOIN links ON links.claim_id = reachable.relative
)
SELECT claim_id, first(relative ORDER BY submitted NULLS LAST, relative) AS family_id, count(*) AS family_size,
       (sum(amount) - first(amount ORDER BY submitted NULLS LAST, relative))::DOUBLE AS rebilled_dollars
FROM reachable
JOIN (
    SELECT claim_id AS relative, submission_date::DATE AS submitted,
           coalesce(billed_amount, 0)::DECIMAL(18, 2) AS amount
    FROM claims_upsert
) USING (relative)
GROUP BY claim_id
HAVING count(*) >= 2
