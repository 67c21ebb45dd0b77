-- uses: stg_claims
WITH cells AS (
    SELECT date_trunc('quarter', service_date)::DATE AS service_quarter, stg_claims.payer_id,
           count(*) FILTER (denial_flag) / count(*) AS rate,
           count(*) / sum(count(*)) OVER (PARTITION BY service_quarter) AS share
    FROM stg_claims JOIN raw_remits USING (claim_id)
    WHERE service_date IS NOT NULL
    GROUP BY service_quarter, stg_claims.payer_id
), earlier AS (
    SELECT * REPLACE ((service_quarter + INTERVAL 3 MONTHS)::DATE AS service_quarter) FROM cells
)
SELECT service_quarter, payer_id,
       coalesce(earlier.share, 0) AS share_before, coalesce(cells.share, 0) AS share_after,
       earlier.rate AS rate_before, cells.rate AS rate_after,
       (share_after - share_before) * coalesce((rate_before + rate_after) / 2, rate_before, rate_after) AS mix_effect,
       coalesce(rate_after - rate_before, 0) * (share_before + share_after) / 2 AS rate_effect
FROM cells FULL JOIN earlier USING (service_quarter, payer_id)
WHERE service_quarter IN (SELECT service_quarter FROM cells INTERSECT SELECT service_quarter FROM earlier)
