-- uses: claims_upsert
WITH waits AS (
    SELECT payer_id, answered IS NOT NULL AS is_answered,
           greatest(0, coalesce(
               answered, greatest((SELECT max(received_at) FROM raw_claims), (SELECT max(received_at) FROM raw_remits))
           )::DATE - submission_date::DATE)::BIGINT AS days
    FROM claims_upsert
    LEFT JOIN (SELECT claim_id, min(received_at) AS answered FROM raw_remits GROUP BY ALL) USING (claim_id)
    WHERE submission_date IS NOT NULL
), steps AS (
    SELECT payer_id, days, count(*) AS answered_claims FROM waits WHERE is_answered GROUP BY ALL
), counted AS (
    SELECT steps.payer_id, steps.days AS days_waited, count(*) AS waiting_claims, answered_claims
    FROM steps JOIN waits ON waits.payer_id IS NOT DISTINCT FROM steps.payer_id AND waits.days >= steps.days
    GROUP BY ALL
)
SELECT *, 1 - product(1 - answered_claims / waiting_claims) OVER (PARTITION BY payer_id ORDER BY days_waited)
          AS answered_share
FROM counted
