-- uses: stg_claims
SELECT payer_id, department_id, filing_limit_days, claims, lags[(claims * 50 + 99) // 100] AS median_lag_days,
       lags[(claims * 95 + 99) // 100] AS p95_lag_days, lags[claims] AS max_lag_days, late_claims, late_dollars
FROM (
    SELECT payer_id, department_id, filing_limit_days, count(*) AS claims, list_sort(list(submission_lag_days)) AS lags,
           count(*) FILTER (submission_lag_days > filing_limit_days) AS late_claims,
           coalesce(sum(billed_amount::DECIMAL(18, 2)) FILTER (submission_lag_days > filing_limit_days), 0)::DOUBLE
               AS late_dollars
    FROM stg_claims
    WHERE submission_lag_days IS NOT NULL
    GROUP BY ALL
)
