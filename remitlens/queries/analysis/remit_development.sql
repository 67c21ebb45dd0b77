-- uses: claims_upsert last_delivery
WITH claims AS (
    SELECT service_month, datediff('month', service_month, min(remit.received_at)) AS answered_after,
           datediff('month', service_month, min(remit.received_at) FILTER (denial_flag)) AS denied_after
    FROM (SELECT claim_id, date_trunc('month', service_date)::DATE AS service_month FROM claims_upsert)
    LEFT JOIN raw_remits remit USING (claim_id)
    GROUP BY claim_id, service_month
), steps AS (
    SELECT service_month,
           unnest(range(1 + greatest(0, datediff('month', service_month, (FROM last_delivery)))))::INTEGER AS months_after
    FROM (SELECT DISTINCT service_month FROM claims)
)
SELECT service_month, months_after, count(*) AS claims,
       count(*) FILTER (answered_after <= months_after) AS answered_claims,
       count(*) FILTER (denied_after <= months_after) AS denied_claims,
       answered_claims / count(*) AS answered_share
FROM steps JOIN claims USING (service_month)
GROUP BY service_month, months_after
