WITH fresh AS @latest_loadable_readings,
facts AS (
    SELECT feed, period, facility_id, generator, outage FROM fresh
    UNION ALL BY NAME
    SELECT * FROM @stored_facts WHERE feed NOT IN (SELECT feed FROM fresh)
), offered_names AS (
    SELECT facility_id, plant_name, 0 AS turn FROM dim_facilities
    UNION ALL SELECT facility_id, plant_name, 1 FROM fresh WHERE feed = 'facility_feed'
    UNION ALL SELECT facility_id, plant_name, 2 FROM fresh WHERE feed = 'generator_feed'
)
SELECT table_name, period, facility_id, generator, NULL::VARCHAR AS plant_name, outage
FROM facts JOIN @fact_of_feed USING (feed)
UNION ALL BY NAME
SELECT 'dim_facilities' AS table_name, facility_id, arg_max_null(plant_name, turn) AS plant_name
FROM offered_names GROUP BY facility_id
