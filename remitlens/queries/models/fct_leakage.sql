-- uses: fct_denials
SELECT payer_id, payer_name, carc_code, carc_desc, department_id, department_name,
       count(*) AS denied_claims, sum(amount)::DOUBLE AS denied_dollars,
       sum(amount)::DOUBLE / count(amount) AS avg_denied_amount,
       min(service_date) AS first_service_date, max(service_date) AS last_service_date
FROM (SELECT *, denied_amount::DECIMAL(18, 2) AS amount FROM fct_denials)
GROUP BY ALL
