-- uses: score_outcomes
SELECT count(*) FILTER (is_true AND is_flagged) AS true_positives, count(*) FILTER (NOT is_true) AS false_positives,
       count(*) FILTER (NOT is_flagged) AS false_negatives,
       count(*) FILTER (injected_error = detected_cause) AS cause_correct,
       coalesce(sum(true_dollars::DECIMAL(18, 2)) FILTER (is_flagged), 0)::DOUBLE AS tp_dollars,
       coalesce(sum(true_dollars::DECIMAL(18, 2)), 0)::DOUBLE AS truth_dollars
FROM score_outcomes
