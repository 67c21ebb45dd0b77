-- uses: stg_claims
SELECT patient_id, payer_id, cpt_code, service_date, count(DISTINCT claim_id) AS claims,
       first(claim_id ORDER BY submission_date NULLS LAST, claim_id) AS original_claim_id,
       min(submission_date) AS first_submission, max(submission_date) AS last_submission
FROM stg_claims
GROUP BY ALL
HAVING claims >= 2
