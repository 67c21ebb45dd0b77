-- uses: confusion_counts
SELECT tp AS true_positives, fp AS false_positives, fn AS false_negatives,
       coalesce((20000 * tp + tp + fp) // nullif(2 * (tp + fp), 0), 0) / 10000 AS precision,
       coalesce((20000 * tp + tp + fn) // nullif(2 * (tp + fn), 0), 0) / 10000 AS recall,
       coalesce((40000 * tp + 2 * tp + fp + fn) // nullif(2 * (2 * tp + fp + fn), 0), 0) / 10000 AS f1,
       coalesce((20000 * cause_correct + tp) // nullif(2 * tp, 0), 0) / 10000 AS cause_accuracy,
       coalesce(sign(found * sought) * ((20000 * abs(found) + abs(sought)) // nullif(2 * abs(sought), 0)), 0) / 10000
           AS dollar_recall
FROM (
    SELECT true_positives AS tp, false_positives AS fp, false_negatives AS fn, cause_correct,
           round(tp_dollars * 100)::HUGEINT AS found, round(truth_dollars * 100)::HUGEINT AS sought
    FROM confusion_counts
)
