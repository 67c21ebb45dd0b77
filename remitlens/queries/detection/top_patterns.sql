-- uses: leakage_patterns
SELECT row_number() OVER (ORDER BY denied_dollars DESC, payer_name, detected_cause, department_name)::INTEGER
           AS pattern_rank, *
FROM leakage_patterns
QUALIFY pattern_rank <= 10
