-- uses: flagged_denials
SELECT row_number() OVER ranking AS cell_rank, payer_id, department_id, cpt_code, detected_cause, denied_claims,
       total::DOUBLE AS denied_dollars,
       (sum(total) OVER ranking)::DOUBLE / (sum(total) OVER ())::DOUBLE AS cumulative_share,
       (sum(total) OVER ranking - total) * 5 < sum(total) OVER () * 4 AS in_top_80
FROM (
    SELECT payer_id, department_id, cpt_code, detected_cause, count(*) AS denied_claims, sum(amount) AS total
    FROM flagged_denials
    GROUP BY ALL
)
WHERE total > 0
WINDOW ranking AS (ORDER BY total DESC, payer_id, department_id, cpt_code, detected_cause)
