SELECT * FROM raw_remits
