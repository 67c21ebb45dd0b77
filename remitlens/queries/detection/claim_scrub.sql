-- uses: checked_deliveries
SELECT claim_id, rule_name, max(billed_amount) AS billed_amount
FROM (SELECT claim_id, unnest(causes) AS rule_name, billed_amount FROM checked_deliveries)
GROUP BY ALL
