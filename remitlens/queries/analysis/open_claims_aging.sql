-- uses: claims_upsert
SELECT payer_id,
       CASE WHEN age IS NULL THEN 'undated' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' WHEN age <= 120 THEN '91-120' ELSE '121+' END AS age_bucket,
       count(*) AS open_claims, coalesce(sum(billed_amount::DECIMAL(18, 2)), 0)::DOUBLE AS open_dollars,
       max(age)::BIGINT AS oldest_days
FROM (
    SELECT *, greatest((SELECT max(received_at) FROM raw_claims), (SELECT max(received_at) FROM raw_remits))::DATE
              - submission_date::DATE AS age
    FROM claims_upsert ANTI JOIN raw_remits USING (claim_id)
)
GROUP BY ALL
