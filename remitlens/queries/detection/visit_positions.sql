-- uses: stg_claims
SELECT patient_id, payer_id, cpt_code, service_date, row_number() OVER visit AS group_position, claim_id,
       first_value(claim_id) OVER visit AS original_claim_id
FROM stg_claims
WINDOW visit AS (
    PARTITION BY patient_id, payer_id, cpt_code, service_date ORDER BY submission_date NULLS LAST, claim_id
)
