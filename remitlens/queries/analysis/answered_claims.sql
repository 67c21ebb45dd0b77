SELECT claim_id, count(*) FILTER (denial_flag) > 0 AS is_denied FROM raw_remits GROUP BY ALL
