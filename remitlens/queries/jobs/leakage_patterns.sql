-- uses: flagged_denials
SELECT payer_name, detected_cause, department_name, count(*) AS denied_claims, sum(amount)::DOUBLE AS denied_dollars
FROM flagged_denials
GROUP BY ALL
HAVING sum(amount) >= 500 AND count(*) >= 3
