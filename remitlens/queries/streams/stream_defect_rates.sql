-- uses: checked_deliveries
SELECT received_at::DATE - days_back::INTEGER AS window_start, department_id, count(*) AS claims,
       count(*) FILTER (is_defective) AS defective_claims,
       coalesce(sum(billed_amount::DECIMAL(18, 2)) FILTER (is_defective), 0)::DOUBLE AS defective_dollars
FROM (
    SELECT DISTINCT claim_id, received_at, department_id, billed_amount, unnest(range(7)) AS days_back,
           len(list_filter(causes, lambda cause: cause <> 'duplicate_claim')) > 0 AS is_defective
    FROM checked_deliveries
)
GROUP BY ALL
