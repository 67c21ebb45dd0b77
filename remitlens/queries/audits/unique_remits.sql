SELECT DISTINCT * FROM raw_remits
