-- uses: staged_deliveries
SELECT * EXCLUDE (received_at, dx_pair_valid) FROM staged_deliveries
