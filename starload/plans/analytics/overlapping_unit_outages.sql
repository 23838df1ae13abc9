WITH episodes AS @unit_episodes,
plant_days AS (
    SELECT facility_id, period, count(*) - 1 AS other_units
    FROM @known_unit_readings WHERE outage > 0 GROUP BY ALL
)
SELECT facility_id, generator, start_period, end_period,
       (SELECT count(*) FROM episodes other
        WHERE other.facility_id = own.facility_id AND other.generator <> own.generator
          AND other.start_period <= own.end_period AND other.end_period >= own.start_period
       ) AS overlapping_episodes,
       count(*) FILTER (other_units > 0) AS shared_days, max(other_units) AS peak_other_units
FROM episodes own JOIN plant_days USING (facility_id)
WHERE period BETWEEN start_period AND end_period
GROUP BY facility_id, generator, start_period, end_period
