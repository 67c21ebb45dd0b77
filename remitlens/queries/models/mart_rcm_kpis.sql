-- uses: claim_month
SELECT service_month, pairs AS total_claims, billed::DOUBLE AS billed_dollars, paid::DOUBLE AS paid_dollars,
       denials AS denied_claims, denied::DOUBLE AS denied_dollars,
       ((20000 * denials + pairs) // (2 * pairs)) / 10000 AS denial_rate,
       ((20000 * (pairs - denials) + pairs) // (2 * pairs)) / 10000 AS first_pass_yield,
       sign(wait_sum) * ((20 * abs(wait_sum) + waits) // (2 * waits)) / 10 AS avg_days_to_remit,
       sign(lag_sum) * ((20 * abs(lag_sum) + lags) // (2 * lags)) / 10 AS avg_submission_lag_days
FROM (
    SELECT service_month, count(*) AS pairs, count(*) FILTER (denial_flag) AS denials,
           sum(billed_amount::DECIMAL(18, 2)) AS billed, sum(paid_amount::DECIMAL(18, 2)) AS paid,
           sum(if(denial_flag, billed_amount, 0)::DECIMAL(18, 2)) AS denied,
           sum(days_to_remit) AS wait_sum, count(days_to_remit) AS waits,
           sum(submission_lag_days) AS lag_sum, count(submission_lag_days) AS lags
    FROM claim_month
    GROUP BY ALL
)
