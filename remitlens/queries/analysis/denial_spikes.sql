-- uses: unique_remits
WITH daily AS (
    SELECT payer_id, remit_date::DATE AS remit_day, count(*) AS remits, count(*) FILTER (denial_flag) AS denials
    FROM unique_remits JOIN ref_payers USING (payer_id)
    WHERE remit_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, denials >= 3 AND prior_remits > 0 AND denials * prior_remits > 2 * prior_denials * remits AS is_spike
FROM (
    SELECT d.*, coalesce(sum(p.remits), 0)::BIGINT AS prior_remits, coalesce(sum(p.denials), 0)::BIGINT AS prior_denials
    FROM daily d LEFT JOIN daily p ON p.payer_id = d.payer_id AND d.remit_day - p.remit_day BETWEEN 1 AND 28
    GROUP BY ALL
)
