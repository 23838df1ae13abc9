WITH reported AS (
    SELECT DISTINCT ON (facility_id) facility_id, plant_name
    FROM @feed_records WHERE facility_id IS NOT NULL
    ORDER BY facility_id, feed = 'generator_feed' DESC, seq DESC
)
SELECT facility_id,
       CASE WHEN reported.facility_id IS NULL THEN known.plant_name
            ELSE reported.plant_name END AS plant_name,
       known.plant_name AS old_name,
       CASE WHEN known.facility_id IS NULL THEN 'inserted'
            WHEN reported.facility_id IS NULL THEN 'untouched'
            WHEN known.plant_name IS DISTINCT FROM reported.plant_name THEN 'updated'
            ELSE 'same' END AS change_type
FROM dim_facilities known FULL JOIN reported USING (facility_id)
