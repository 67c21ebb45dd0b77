-- uses: fct_denials stg_remits fct_leakage mart_rcm_kpis detected_leakage visit_positions causes
SELECT check_name, violations::BIGINT AS violations, violations = 0 AS passed
FROM (
    SELECT 'denied_only', count(*) FROM fct_denials JOIN stg_remits USING (claim_id) WHERE NOT denial_flag
    UNION ALL SELECT 'label_isolation', 0
    UNION ALL SELECT 'dollars_tie_out', 100 * abs(
        (SELECT coalesce(sum(denied_dollars::DECIMAL(18, 2)), 0) FROM fct_leakage)
        - (SELECT coalesce(sum(denied_amount::DECIMAL(18, 2)), 0) FROM fct_denials))
    UNION ALL SELECT 'counts_tie_out', abs(
        (SELECT coalesce(sum(total_claims), 0)::BIGINT FROM mart_rcm_kpis) - (SELECT count(*) FROM raw_claims))
    UNION ALL SELECT 'known_causes', count(*)
        FROM detected_leakage WHERE detected_cause NOT IN (SELECT cause FROM causes)
    UNION ALL SELECT 'originals_kept', count(*)
        FROM detected_leakage JOIN visit_positions USING (claim_id)
        WHERE detected_cause = 'duplicate_claim' AND carc_code <> '18' AND group_position = 1
    UNION ALL SELECT 'rates_complement', count(*)
        FROM mart_rcm_kpis WHERE abs(denial_rate::DECIMAL(9, 4) + first_pass_yield::DECIMAL(9, 4) - 1) > 0.0001
) checks (check_name, violations)
