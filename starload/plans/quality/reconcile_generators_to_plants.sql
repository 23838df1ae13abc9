WITH plants AS (
    SELECT period, facility_id, CASE WHEN isfinite(outage) THEN outage END AS plant_outage
    FROM fact_facility_outages
), unit_days AS (
    SELECT period, facility_id, count(*) AS unit_rows,
           count(*) FILTER (isfinite(outage)) AS known_rows,
           sum(outage) FILTER (isfinite(outage)) AS unit_sum
    FROM fact_generator_outages GROUP BY ALL
)
SELECT period, facility_id,
       CASE WHEN plants.period IS NULL THEN 'no_plant_row'
            WHEN unit_rows IS NULL THEN 'no_unit_rows'
            WHEN plant_outage IS NULL OR known_rows < unit_rows THEN 'unknown_value'
            WHEN abs(plant_outage - unit_sum) > 0.0005 THEN 'mismatch' END AS problem,
       plant_outage, coalesce(unit_rows, 0) AS units, unit_sum
FROM plants FULL JOIN unit_days USING (period, facility_id)
WHERE problem IS NOT NULL
