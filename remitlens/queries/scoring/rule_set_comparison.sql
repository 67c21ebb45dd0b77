-- uses: checked_denials causes
WITH rule_sets AS (
    SELECT unnest(['standard', 'reversed', 'codes_only']) AS rule_set, NULL AS left_out
    UNION ALL SELECT 'without_' || cause, cause FROM causes
), denials AS (
    SELECT amount, denial_causes, detected_cause, causes.cause AS coded_cause, is_preventable, injected_error
    FROM checked_denials LEFT JOIN claim_labels USING (claim_id) LEFT JOIN causes ON primary_code = carc_code
), verdicts AS (
    SELECT *, CASE
                  WHEN rule_set = 'reversed' THEN denial_causes[-1]
                  WHEN rule_set = 'codes_only' THEN coded_cause
                  WHEN detected_cause = left_out THEN denial_causes[2]
                  ELSE detected_cause
              END AS verdict
    FROM rule_sets LEFT JOIN denials ON true
)
SELECT rule_set, count(verdict) AS flagged_rows,
       coalesce(sum(amount) FILTER (verdict IS NOT NULL), 0)::DOUBLE AS flagged_dollars,
       count(verdict) FILTER (is_preventable) AS true_flagged,
       count(*) FILTER (is_preventable AND verdict = injected_error) AS cause_correct,
       count(*) FILTER (is_preventable AND verdict IS NULL) AS missed_rows,
       count(*) FILTER (verdict IS DISTINCT FROM detected_cause) AS changed_rows
FROM verdicts
GROUP BY ALL
