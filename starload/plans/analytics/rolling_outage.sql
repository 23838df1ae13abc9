SELECT facility_id, period, avg(known) OVER last_7 AS mean_7d, avg(known) OVER last_30 AS mean_30d,
       max(known) OVER last_30 AS peak_30d, count(known) OVER last_30 AS known_30d,
       24 * sum(known) OVER (PARTITION BY facility_id, year(period) ORDER BY period) AS ytd_mwh
FROM (SELECT *, CASE WHEN isfinite(outage) THEN outage END AS known FROM fact_facility_outages)
WINDOW last_7 AS (PARTITION BY facility_id ORDER BY period RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY facility_id ORDER BY period RANGE INTERVAL 29 DAYS PRECEDING)
