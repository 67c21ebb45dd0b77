-- uses: unique_remits claims_upsert
SELECT *
FROM (
    SELECT remit_id,
           unnest([
               if(claim.claim_id IS NULL, 'no_claim', NULL),
               if(remit.payer_id <> claim.payer_id, 'payer_mismatch', NULL),
               if(remit.billed_amount::DECIMAL(18, 2) <> claim.billed_amount::DECIMAL(18, 2), 'billed_mismatch', NULL),
               if(remit_date::DATE < submission_date::DATE, 'before_submission', NULL),
               if(paid_amount::DECIMAL(18, 2) + adjustment_amount::DECIMAL(18, 2)
                  <> remit.billed_amount::DECIMAL(18, 2), 'unbalanced', NULL),
               if(carc_desc IS NULL, 'unknown_code', NULL),
               if(denial_flag IS NULL, 'no_decision', NULL)
           ]) AS problem,
           remit.claim_id, remit.payer_id, remit.billed_amount
    FROM unique_remits remit
    LEFT JOIN ref_carc USING (carc_code)
    LEFT JOIN claims_upsert claim ON claim.claim_id = remit.claim_id
)
WHERE problem IS NOT NULL
