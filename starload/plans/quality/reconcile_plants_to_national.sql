WITH nation AS (
    SELECT period, CASE WHEN isfinite(outage) THEN outage END AS national_outage
    FROM fact_us_outages
), plant_days AS (
    SELECT period, count(*) FILTER (isfinite(outage)) AS known_plants,
           sum(outage) FILTER (isfinite(outage)) AS plant_sum
    FROM fact_facility_outages GROUP BY period
), unit_days AS (
    SELECT period, count(*) FILTER (isfinite(outage)) AS known_units,
           sum(outage) FILTER (isfinite(outage)) AS unit_sum
    FROM fact_generator_outages GROUP BY period
)
SELECT period, national_outage,
       coalesce(known_plants, 0) AS plants, plant_sum,
       plant_sum / nullif(national_outage, 0) AS plant_coverage,
       coalesce(known_units, 0) AS units, unit_sum,
       unit_sum / nullif(national_outage, 0) AS unit_coverage
FROM nation FULL JOIN plant_days USING (period) FULL JOIN unit_days USING (period)
