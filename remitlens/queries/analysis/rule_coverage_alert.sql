-- uses: checked_denials
WITH months AS (
    SELECT service_month, coalesce(sum(amount), 0) AS denied,
           coalesce(sum(amount) FILTER (detected_cause IS NULL), 0) AS unexplained,
           denied > 0 AND unexplained * 5 > denied AS over_limit
    FROM checked_denials
    WHERE service_month IS NOT NULL
    GROUP BY service_month
)
SELECT m.service_month, m.denied::DOUBLE AS denied_dollars, m.unexplained::DOUBLE AS unclassified_dollars,
       if(m.denied > 0, m.unexplained::DOUBLE / m.denied::DOUBLE, NULL) AS unclassified_share, m.over_limit,
       m.over_limit AND coalesce(prior.over_limit, false) AS alert
FROM months m LEFT JOIN months prior ON prior.service_month + INTERVAL 1 MONTH = m.service_month
