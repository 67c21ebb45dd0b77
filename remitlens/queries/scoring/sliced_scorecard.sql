-- uses: checked_denials
WITH denials AS (
    SELECT payer_id, date_trunc('quarter', service_date)::DATE AS service_quarter, claim_id, amount, detected_cause
    FROM checked_denials
), outcomes AS (
    SELECT coalesce(t.payer_id, f.payer_id) AS payer_id,
           coalesce(t.service_quarter, f.service_quarter) AS service_quarter,
           t.claim_id IS NOT NULL AS is_true, f.claim_id IS NOT NULL AS is_flagged,
           injected_error = f.detected_cause AS is_right, t.amount
    FROM (SELECT * FROM denials JOIN claim_labels USING (claim_id) WHERE is_preventable) t
    FULL JOIN (SELECT * FROM denials WHERE detected_cause IS NOT NULL) f
        ON t.claim_id = f.claim_id AND t.payer_id = f.payer_id
        AND t.service_quarter IS NOT DISTINCT FROM f.service_quarter
), slices AS (
    SELECT payer_id, service_quarter, count(*) FILTER (is_true AND is_flagged) AS tp,
           count(*) FILTER (NOT is_true) AS fp, count(*) FILTER (NOT is_flagged) AS fn,
           count(*) FILTER (is_right) AS cause_correct,
           coalesce(sum(amount) FILTER (is_flagged), 0)::DOUBLE AS tp_dollars,
           coalesce(sum(amount), 0)::DOUBLE AS truth_dollars
    FROM (SELECT * FROM outcomes UNION ALL BY NAME SELECT payer_id, service_quarter FROM denials)
    GROUP BY ALL
)
SELECT payer_id, service_quarter, tp AS true_positives, fp AS false_positives, fn AS false_negatives, cause_correct,
       tp_dollars, truth_dollars,
       coalesce((20000 * tp + tp + fp) // nullif(2 * (tp + fp), 0), 0) / 10000 AS precision,
       coalesce((20000 * tp + tp + fn) // nullif(2 * (tp + fn), 0), 0) / 10000 AS recall
FROM slices
