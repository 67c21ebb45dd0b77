-- uses: staged_deliveries stg_remits
SELECT claim.* EXCLUDE (billed_amount, units, received_at, dx_pair_valid),
       remit_date, (remit_date - submission_date)::BIGINT AS days_to_remit, carc_code, carc_desc,
       denial.billed_amount, denial.billed_amount AS denied_amount, dx_pair_valid
FROM staged_deliveries claim JOIN stg_remits denial ON claim.claim_id = denial.claim_id AND denial_flag
