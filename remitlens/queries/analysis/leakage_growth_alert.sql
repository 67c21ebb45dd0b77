-- uses: mart_rcm_kpis flagged_denials
WITH months AS (
    SELECT service_month, coalesce(billed_dollars, 0)::DECIMAL(19, 2) AS billed,
           coalesce(sum(amount), 0)::DECIMAL(19, 2) AS preventable
    FROM mart_rcm_kpis LEFT JOIN flagged_denials USING (service_month)
    WHERE service_month IS NOT NULL
    GROUP BY ALL
), growth AS (
    SELECT m.service_month, m.billed::DOUBLE AS billed_dollars, m.preventable::DOUBLE AS preventable_dollars,
           if(p.billed > 0, (m.billed - p.billed)::DOUBLE / p.billed::DOUBLE, NULL) AS billed_growth,
           if(p.preventable > 0, (m.preventable - p.preventable)::DOUBLE / p.preventable::DOUBLE, NULL)
               AS preventable_growth,
           coalesce(p.billed > 0 AND p.preventable > 0 AND m.preventable * p.billed > m.billed * p.preventable, false)
               AS grows_faster
    FROM months m LEFT JOIN months p ON p.service_month + INTERVAL 1 MONTH = m.service_month
)
SELECT m.*, m.grows_faster AND coalesce(p.grows_faster, false) AS alert
FROM growth m LEFT JOIN growth p ON p.service_month + INTERVAL 1 MONTH = m.service_month
