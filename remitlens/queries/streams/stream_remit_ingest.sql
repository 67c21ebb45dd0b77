-- uses: stg_remits
SELECT DISTINCT * FROM stg_remits WHERE claim_id IS NOT NULL AND denial_flag IS NOT NULL
