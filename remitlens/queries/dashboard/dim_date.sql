-- uses: fct_denials mart_rcm_kpis
SELECT moment::DATE AS calendar_date, year(moment)::INTEGER AS calendar_year,
       quarter(moment)::INTEGER AS calendar_quarter, month(moment)::INTEGER AS calendar_month,
       date_trunc('month', moment)::DATE AS month_start, isodow(moment)::INTEGER AS day_of_week
FROM (
    SELECT unnest(generate_series(min(service_date), max(service_date), INTERVAL 1 DAY)) AS moment
    FROM (SELECT service_date FROM fct_denials UNION ALL SELECT service_month FROM mart_rcm_kpis)
)
