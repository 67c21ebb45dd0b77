SELECT DISTINCT * FROM raw_claims QUALIFY received_at = max(received_at) OVER (PARTITION BY claim_id)
