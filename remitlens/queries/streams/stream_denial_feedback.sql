-- uses: unique_remits checked_deliveries
SELECT remit_id, claim_id, department_id, carc_code, remit.billed_amount AS denied_amount,
       CASE WHEN department_id IS NULL THEN 'no_claim' WHEN carc_code = '18' THEN 'duplicate_claim'
            ELSE coalesce(causes[1], 'unclassified') END AS outcome
FROM unique_remits remit
LEFT JOIN (
    SELECT * FROM checked_deliveries QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC) = 1
) USING (claim_id)
WHERE denial_flag
