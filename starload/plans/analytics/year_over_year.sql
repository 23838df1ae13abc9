WITH means AS (
    SELECT facility_id, date_trunc('month', period)::DATE AS month_start, avg(outage) AS mean_outage
    FROM (SELECT * FROM fact_facility_outages UNION ALL BY NAME SELECT * FROM fact_us_outages)
    WHERE isfinite(outage) GROUP BY ALL
), ratios AS (
    SELECT later.*, earlier.mean_outage AS prior_mean,
           CASE WHEN prior_mean > 0.0005 THEN later.mean_outage / prior_mean END AS plant_ratio
    FROM means later LEFT JOIN means earlier
      ON later.facility_id IS NOT DISTINCT FROM earlier.facility_id
     AND later.month_start = earlier.month_start + INTERVAL 12 MONTHS
)
SELECT plant.*, nation.plant_ratio AS national_ratio
FROM ratios plant LEFT JOIN (SELECT * FROM ratios WHERE facility_id IS NULL) nation
USING (month_start)
WHERE plant.facility_id IS NOT NULL
