-- uses: stg_claims stg_remits
SELECT payer_id, pairs, waits[(pairs * 50 + 99) // 100] AS p50_days, waits[(pairs * 90 + 99) // 100] AS p90_days,
       waits[(pairs * 99 + 99) // 100] AS p99_days
FROM (
    SELECT stg_claims.payer_id, count(*) AS pairs, list_sort(list((remit_date - submission_date)::BIGINT)) AS waits
    FROM stg_claims JOIN stg_remits USING (claim_id)
    WHERE remit_date - submission_date IS NOT NULL
    GROUP BY ROLLUP (stg_claims.payer_id)
)
WHERE pairs > 0
