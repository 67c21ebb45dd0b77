-- uses: score_outcomes
SELECT is_true, injected_error, detected_cause, count(*) AS outcome_rows, count(DISTINCT claim_id) AS claims,
       sum(true_dollars::DECIMAL(18, 2))::DOUBLE AS true_dollars
FROM score_outcomes
GROUP BY ALL
