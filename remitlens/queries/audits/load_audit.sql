SELECT table_name, received_day, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (received_day - own_day > 2) AS late_rows, count(*) FILTER (own_day IS NULL) AS undated_rows,
       count(*) FILTER (is_denial) AS denial_rows,
       coalesce(sum(billed_amount::DECIMAL(18, 2)), 0)::DOUBLE AS billed_dollars
FROM (
    SELECT 'raw_claims', received_at::DATE, claim_id, submission_date::DATE, false, billed_amount FROM raw_claims
    UNION ALL
    SELECT 'raw_remits', received_at::DATE, remit_id, remit_date::DATE, denial_flag, billed_amount FROM raw_remits
) deliveries (table_name, received_day, id, own_day, is_denial, billed_amount)
GROUP BY ALL
