-- uses: checked_deliveries load_ends
WITH known AS (
    SELECT load_number, load_end, claim_id, list_filter(causes, lambda cause: cause <> 'duplicate_claim')[1] AS defect,
           row_number() OVER (
               PARTITION BY load_number, patient_id, payer_id, cpt_code, service_date
               ORDER BY submission_date NULLS LAST, claim_id
           ) AS group_position
    FROM checked_deliveries JOIN load_ends ON received_at < load_end
), states AS (
    SELECT load_number, claim_id, if(is_resubmission OR carc_code = '18', 'duplicate_claim', defect) AS detected_cause,
           count(*) AS stored_rows, sum(billed_amount::DECIMAL(18, 2)) AS total
    FROM (SELECT *, max(group_position) OVER (PARTITION BY load_number, claim_id) > 1 AS is_resubmission FROM known)
    JOIN raw_remits USING (claim_id)
    WHERE denial_flag AND received_at < load_end
    GROUP BY ALL
)
SELECT load_number, claim_id, detected_cause, coalesce(earlier.stored_rows, 0) AS rows_before,
       coalesce(states.stored_rows, 0) AS rows_after, coalesce(states.total, 0)::DOUBLE AS dollars_after
FROM states
FULL JOIN (SELECT * REPLACE (load_number + 1 AS load_number) FROM states WHERE load_number < 3) earlier
    USING (load_number, claim_id, detected_cause)
WHERE detected_cause IS NOT NULL AND rows_before <> rows_after
