-- uses: star_dimensions dim_date denial_measures kpi_measures command_center top_leakage_pattern
-- uses: leakage_matrix root_cause_tree claim_worklist rule_coverage_alert leakage_growth_alert
SELECT 'dim_payer' AS table_name, count(*) AS row_count FROM star_dimensions WHERE dimension = 'payer'
UNION ALL SELECT 'dim_department', count(*) FROM star_dimensions WHERE dimension = 'department'
UNION ALL SELECT 'dim_cause', count(*) FROM star_dimensions WHERE dimension = 'cause'
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'denial_measures', count(*) FROM denial_measures
UNION ALL SELECT 'kpi_measures', count(*) FROM kpi_measures
UNION ALL SELECT 'command_center', count(*) FROM command_center
UNION ALL SELECT 'top_leakage_pattern', count(*) FROM top_leakage_pattern
UNION ALL SELECT 'leakage_matrix', count(*) FROM leakage_matrix
UNION ALL SELECT 'root_cause_tree', count(*) FROM root_cause_tree
UNION ALL SELECT 'claim_worklist', count(*) FROM claim_worklist
UNION ALL SELECT 'rule_coverage_alert', count(*) FROM rule_coverage_alert
UNION ALL SELECT 'leakage_growth_alert', count(*) FROM leakage_growth_alert
