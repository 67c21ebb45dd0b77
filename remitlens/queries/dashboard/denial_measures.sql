-- uses: checked_denials
SELECT *, preventable_dollars / nullif(denied_dollars, 0) AS preventable_share
FROM (
    SELECT grouping(payer_id) = 0 AS by_payer, grouping(department_id) = 0 AS by_department,
           grouping(service_month) = 0 AS by_month, payer_id, department_id, service_month,
           nullif(count(*), 0) AS denied_claims, sum(amount)::DOUBLE AS denied_dollars,
           nullif(count(detected_cause), 0) AS preventable_claims,
           sum(amount) FILTER (detected_cause IS NOT NULL)::DOUBLE AS preventable_dollars
    FROM checked_denials
    GROUP BY CUBE (payer_id, department_id, service_month)
)
