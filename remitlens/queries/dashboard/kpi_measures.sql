-- uses: mart_rcm_kpis
SELECT grain, period_start, total_claims, denied_claims,
       billed::DOUBLE AS billed_dollars, paid::DOUBLE AS paid_dollars, denied::DOUBLE AS denied_dollars,
       denied_claims / total_claims AS denial_rate, 1 - denied_claims / total_claims AS first_pass_yield,
       paid::DOUBLE / nullif(billed - denied, 0)::DOUBLE AS net_collection_proxy
FROM (
    SELECT CASE grouping(quarter_start, year_start) WHEN 1 THEN 'quarter' WHEN 2 THEN 'year' ELSE 'total' END AS grain,
           coalesce(quarter_start, year_start) AS period_start,
           sum(total_claims)::BIGINT AS total_claims, sum(denied_claims)::BIGINT AS denied_claims,
           sum(billed_dollars::DECIMAL(18, 2)) AS billed, sum(paid_dollars::DECIMAL(18, 2)) AS paid,
           sum(denied_dollars::DECIMAL(18, 2)) AS denied
    FROM (
        SELECT *, date_trunc('quarter', service_month)::DATE AS quarter_start,
               date_trunc('year', service_month)::DATE AS year_start
        FROM mart_rcm_kpis
    )
    GROUP BY GROUPING SETS ((quarter_start), (year_start), ())
)
WHERE grain = 'total' OR period_start IS NOT NULL
