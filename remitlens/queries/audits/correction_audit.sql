-- uses: checked_deliveries
WITH versions AS (
    SELECT *, lag(causes) OVER (PARTITION BY claim_id ORDER BY received_at) AS earlier
    FROM (SELECT DISTINCT claim_id, received_at, payer_id, department_id, billed_amount, causes FROM checked_deliveries)
)
SELECT claim_id, received_at, rule_name,
       CASE WHEN NOT list_contains(causes, rule_name) THEN 'cured'
            WHEN list_contains(earlier, rule_name) THEN 'remains'
            ELSE 'introduced' END AS outcome,
       payer_id, department_id, billed_amount,
       EXISTS (
           FROM raw_remits remit
           WHERE remit.claim_id = correction.claim_id AND denial_flag AND remit.received_at < correction.received_at
       ) AS after_denial
FROM (SELECT *, unnest(list_distinct(causes || earlier)) AS rule_name FROM versions WHERE earlier IS NOT NULL) correction
WHERE rule_name <> 'duplicate_claim'
