WITH fresh AS (SELECT * FROM @latest_loadable_readings WHERE feed = 'generator_feed'),
fact AS (
    SELECT period, facility_id, generator, outage FROM fresh
    UNION ALL BY NAME
    SELECT * FROM fact_generator_outages ANTI JOIN fresh USING (period, facility_id, generator)
)
SELECT period, facility_id, generator, plant_name, outage
FROM fact LEFT JOIN @plants_after_unit_load USING (facility_id)
