-- uses: unique_remits
SELECT payer_id, remit_date::DATE AS remit_day, count(*) FILTER (in_time) AS remits,
       count(*) FILTER (in_time AND denial_flag) AS denials,
       coalesce(sum(billed_amount::DECIMAL(18, 2)) FILTER (in_time AND denial_flag), 0)::DOUBLE AS denied_dollars,
       count(*) FILTER (NOT in_time) AS late_remits
FROM (SELECT *, received_at::DATE - remit_date::DATE <= 30 AS in_time FROM unique_remits)
WHERE remit_date IS NOT NULL
GROUP BY ALL
