SELECT facility_id, generator, period_year, period_month,
       count(*) AS readings, count(known) AS known_readings,
       24 * sum(known) AS lost_mwh, avg(known) AS mean_outage, max(known) AS peak_outage
FROM (
    SELECT *, year(period) AS period_year, month(period) AS period_month,
           CASE WHEN isfinite(outage) THEN outage END AS known
    FROM fact_generator_outages
)
GROUP BY ROLLUP (facility_id, generator), ROLLUP (period_year, period_month)
HAVING count(*) > 0
