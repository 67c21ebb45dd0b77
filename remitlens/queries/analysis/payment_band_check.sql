-- uses: unique_remits
SELECT payer_id, date_trunc('month', remit_date)::DATE AS remit_month, count(*) AS payments,
       count(*) FILTER (paid < 0.45 * billed) AS underpaid, count(*) FILTER (paid > 0.75 * billed) AS overpaid,
       sum(greatest(0.45 * billed - paid, 0))::DOUBLE AS shortfall_dollars,
       sum(greatest(paid - 0.75 * billed, 0))::DOUBLE AS excess_dollars
FROM (SELECT *, paid_amount::DECIMAL(24, 2) AS paid, billed_amount::DECIMAL(24, 2) AS billed FROM unique_remits)
WHERE NOT denial_flag AND billed > 0 AND paid IS NOT NULL
GROUP BY ALL
