-- uses: claims_upsert last_delivery
WITH spans AS (
    SELECT payer_id, coalesce(billed_amount, 0)::DECIMAL(18, 2) AS amount, last_day(submission_date) AS opened,
           if(answered IS NULL, NULL, last_day(greatest(answered, submission_date))) AS closed
    FROM claims_upsert
    LEFT JOIN (SELECT claim_id, min(remit_date) AS answered FROM raw_remits GROUP BY ALL) USING (claim_id)
    WHERE submission_date IS NOT NULL
), months AS (
    SELECT DISTINCT payer_id, month_end, (month_end + 1 - INTERVAL 3 MONTHS)::DATE AS period_start
    FROM (
        SELECT payer_id, last_day(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))) AS month_end
        FROM (
            SELECT payer_id, date_trunc('month', min(opened)) AS first_month,
                   greatest(max(opened), max(closed), (FROM last_delivery)) AS last_month
            FROM spans GROUP BY payer_id
        )
    )
)
SELECT * EXCLUDE (recent, period_start),
       if(recent > 0, open_dollars / recent * (month_end + 1 - period_start), NULL) AS days_in_receivables
FROM (
    SELECT months.payer_id, month_end, period_start,
           sum(if(opened = month_end, amount, 0))::DOUBLE AS submitted_dollars,
           sum(if(closed = month_end, amount, 0))::DOUBLE AS answered_dollars,
           sum(if(closed <= month_end, 0, amount))::DOUBLE AS open_dollars,
           sum(if(opened >= period_start, amount, 0))::DOUBLE AS recent
    FROM months JOIN spans ON spans.payer_id IS NOT DISTINCT FROM months.payer_id AND opened <= month_end
    GROUP BY ALL
)
