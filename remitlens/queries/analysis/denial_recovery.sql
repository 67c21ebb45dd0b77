-- uses: flagged_denials unique_remits
SELECT payer_id, detected_cause, count(*) AS cases, count(*) FILTER (paid > 0) AS recovered_cases,
       coalesce(sum(paid) FILTER (paid > 0), 0)::DOUBLE AS recovered_dollars,
       avg(waited) FILTER (paid > 0) AS avg_days_to_recover
FROM (
    SELECT c.payer_id, detected_cause, c.claim_id, sum(paid_amount::DECIMAL(18, 2)) AS paid,
           min(remit_date::DATE - denial_day) FILTER (paid_amount > 0) AS waited
    FROM (
        SELECT payer_id, detected_cause, claim_id, min(remit_date) AS denial_day
        FROM flagged_denials
        WHERE remit_date IS NOT NULL
        GROUP BY ALL
    ) c
    LEFT JOIN unique_remits r ON r.claim_id = c.claim_id AND remit_date::DATE > denial_day
    GROUP BY ALL
)
GROUP BY ALL
