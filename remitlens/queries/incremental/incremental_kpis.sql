-- uses: staged_deliveries load_ends
SELECT *, ((20000 * denied_claims + total_claims) // (2 * total_claims)) / 10000 AS denial_rate,
       total_claims - lag(total_claims, 1, 0) OVER (PARTITION BY service_month ORDER BY load_number) AS added_claims
FROM (
    SELECT load_number, date_trunc('month', service_date)::DATE AS service_month, count(*) AS total_claims,
           count(*) FILTER (denial_flag) AS denied_claims,
           sum(claim.billed_amount::DECIMAL(18, 2))::DOUBLE AS billed_dollars,
           sum(paid_amount::DECIMAL(18, 2))::DOUBLE AS paid_dollars,
           sum(if(denial_flag, claim.billed_amount, 0)::DECIMAL(18, 2))::DOUBLE AS denied_dollars
    FROM staged_deliveries claim
    JOIN raw_remits remit USING (claim_id)
    JOIN load_ends ON greatest(claim.received_at, remit.received_at) < load_end
    GROUP BY ALL
)
