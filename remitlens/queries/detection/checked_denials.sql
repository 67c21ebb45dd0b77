-- uses: checked_deliveries stg_remits
SELECT claim.* EXCLUDE (billed_amount, causes), remit_date, carc_code, carc_desc,
       denial.billed_amount AS denied_amount, denial.billed_amount::DECIMAL(18, 2) AS amount,
       if(carc_code = '18' AND NOT list_contains(claim.causes, 'duplicate_claim'),
          list_prepend('duplicate_claim', claim.causes), claim.causes) AS denial_causes,
       denial_causes[1] AS detected_cause,
       date_trunc('month', service_date)::DATE AS service_month
FROM checked_deliveries claim JOIN stg_remits denial ON claim.claim_id = denial.claim_id AND denial_flag
