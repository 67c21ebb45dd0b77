-- uses: stg_claims stg_remits fct_denials fct_leakage mart_rcm_kpis
SELECT model, build_order, build_order > 2 AS is_stored, row_count, coalesce(total, 0)::DOUBLE AS control_dollars
FROM (
    SELECT 'stg_claims', 1, count(*), sum(billed_amount::DECIMAL(18, 2)) FROM stg_claims
    UNION ALL SELECT 'stg_remits', 2, count(*), sum(billed_amount::DECIMAL(18, 2)) FROM stg_remits
    UNION ALL SELECT 'fct_denials', 3, count(*), sum(denied_amount::DECIMAL(18, 2)) FROM fct_denials
    UNION ALL SELECT 'fct_leakage', 4, count(*), sum(denied_dollars::DECIMAL(18, 2)) FROM fct_leakage
    UNION ALL SELECT 'mart_rcm_kpis', 5, count(*), sum(denied_dollars::DECIMAL(18, 2)) FROM mart_rcm_kpis
) totals (model, build_order, row_count, total)
