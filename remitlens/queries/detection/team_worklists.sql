-- uses: flagged_denials claim_status_merge
SELECT detected_cause, department_id,
       row_number() OVER (
           PARTITION BY detected_cause, department_id ORDER BY denied_amount DESC NULLS LAST, claim_id
       )::INTEGER AS queue_rank,
       claim_id, denied_amount
FROM (
    SELECT detected_cause, department_id, claim_id, max(denied_amount) AS denied_amount
    FROM flagged_denials
    WHERE claim_id NOT IN (SELECT claim_id FROM claim_status_merge WHERE net_paid > 0)
    GROUP BY ALL
)
QUALIFY queue_rank <= 20
