-- uses: causes
SELECT *, mismatched / nullif(preventable_denials, 0) AS mismatch_rate
FROM (
    SELECT grouping(payer_id) = 1 AS is_total, payer_id, count(*) AS preventable_denials,
           count(*) FILTER (carc_code IS DISTINCT FROM primary_code) AS mismatched
    FROM raw_remits JOIN claim_labels USING (claim_id) JOIN causes ON cause = injected_error
    WHERE denial_flag AND is_preventable
    GROUP BY ROLLUP (payer_id)
)
