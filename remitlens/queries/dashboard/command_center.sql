-- uses: mart_rcm_kpis checked_denials
SELECT grouping(mart.service_month) = 1 AS is_total, mart.service_month,
       sum(denied_claims) / sum(total_claims) AS denial_rate,
       1 - sum(denied_claims) / sum(total_claims) AS first_pass_yield,
       sum(denied)::DOUBLE AS denied_dollars, sum(preventable)::DOUBLE AS preventable_dollars
FROM mart_rcm_kpis mart
LEFT JOIN (
    SELECT service_month, sum(amount) AS denied, sum(amount) FILTER (detected_cause IS NOT NULL) AS preventable
    FROM checked_denials
    GROUP BY ALL
) denials ON mart.service_month IS NOT DISTINCT FROM denials.service_month
GROUP BY ROLLUP (mart.service_month)
