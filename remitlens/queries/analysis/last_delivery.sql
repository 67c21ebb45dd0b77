-- The moment that a report is as of.
SELECT greatest((SELECT max(received_at) FROM raw_claims), (SELECT max(received_at) FROM raw_remits)) AS moment
