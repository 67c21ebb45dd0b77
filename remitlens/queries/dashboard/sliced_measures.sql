-- uses: checked_denials causes
SELECT *, preventable_dollars / nullif(denied_dollars, 0) AS preventable_share
FROM (
    SELECT payer_id, cause AS detected_cause, count(*) AS denied_claims, sum(amount)::DOUBLE AS denied_dollars,
           nullif(count(*) FILTER (given = cause), 0) AS preventable_claims,
           sum(amount) FILTER (given = cause)::DOUBLE AS preventable_dollars
    FROM (
        SELECT payer_id, amount, detected_cause AS given, unnest((SELECT list(cause) FROM causes)) AS cause
        FROM checked_denials
        WHERE year(service_date) = 2025
    )
    GROUP BY payer_id, cause
)
