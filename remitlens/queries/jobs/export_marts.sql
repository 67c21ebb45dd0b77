-- uses: build_models detection_summary
SELECT table_name, table_name || '.parquet' AS export_name, row_count, denied_dollars
FROM (
    SELECT model, row_count, control_dollars FROM build_models WHERE is_stored
    UNION ALL SELECT 'detected_leakage', * FROM detection_summary
) exports (table_name, row_count, denied_dollars)
