-- uses: valid_dx_pairs
SELECT 'raw_claims' AS table_name, count(*) AS row_count FROM raw_claims
UNION ALL SELECT 'raw_remits', count(*) FROM raw_remits
UNION ALL SELECT 'ref_payers', count(*) FROM ref_payers
UNION ALL SELECT 'ref_departments', count(*) FROM ref_departments
UNION ALL SELECT 'ref_procedures', count(*) FROM ref_procedures
UNION ALL SELECT 'ref_valid_dx_pairs', count(*) FROM valid_dx_pairs
UNION ALL SELECT 'ref_carc', count(*) FROM ref_carc
