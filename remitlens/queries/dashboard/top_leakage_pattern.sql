-- uses: flagged_denials
SELECT department_id, string_agg(label, '' ORDER BY label) AS top_pattern, max(total)::DOUBLE AS top_dollars,
       count(*) AS tied_patterns
FROM (
    SELECT department_id, payer_name || ' / ' || detected_cause AS label, coalesce(sum(amount), 0) AS total
    FROM flagged_denials
    GROUP BY payer_name, detected_cause, ROLLUP (department_id)
    QUALIFY total = max(total) OVER (PARTITION BY department_id)
)
GROUP BY ALL
