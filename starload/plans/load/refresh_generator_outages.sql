WITH fresh AS (SELECT * FROM @refreshed_readings WHERE dataset = 'generator-nuclear-outages')
SELECT period, facility_id, generator, plant_name, outage FROM fresh
UNION ALL
SELECT period, facility_id, generator, plant_name, outage
FROM fact_generator_outages LEFT JOIN dim_facilities USING (facility_id)
WHERE NOT EXISTS (SELECT * FROM fresh)
