-- uses: stg_claims stg_remits
SELECT date_trunc('month', service_date)::DATE AS service_month, claim_id, remit_id, stg_claims.billed_amount,
       paid_amount, denial_flag, (remit_date - submission_date)::BIGINT AS days_to_remit, submission_lag_days
FROM stg_claims JOIN stg_remits USING (claim_id)
