-- uses: stg_claims claim_scrub answered_claims
WITH rates AS (
    SELECT payer_id, coalesce(rule_name, 'none') AS rule_name, count(*) AS claims,
           count(*) FILTER (is_denied) AS denied_claims, count(*) FILTER (is_denied) / count(*) AS denial_rate
    FROM (SELECT DISTINCT payer_id, claim_id FROM stg_claims)
    JOIN answered_claims USING (claim_id)
    LEFT JOIN claim_scrub USING (claim_id)
    GROUP BY ALL
)
SELECT rates.*, rates.denial_rate / nullif(clean.denial_rate, 0) AS lift
FROM rates LEFT JOIN rates clean ON clean.payer_id = rates.payer_id AND clean.rule_name = 'none'
