WITH RECURSIVE spellings AS (
    SELECT facility_id, plant_name FROM dim_facilities
    UNION SELECT facility, facility_name FROM facility_feed
    UNION SELECT facility, facility_name FROM generator_feed
), holders AS (
    SELECT DISTINCT facility_id, nullif(lower(trim(plant_name, ' ')), '') AS name
    FROM spellings WHERE facility_id <> ''
), reachable (facility_id, other_id) AS (
    SELECT DISTINCT facility_id, facility_id FROM holders
    UNION
    SELECT reachable.facility_id, namesake.facility_id
    FROM reachable
    JOIN holders other ON other.facility_id = reachable.other_id
    JOIN holders namesake ON namesake.name = other.name
)
SELECT facility_id, min(other_id) AS group_id, count(*) AS group_size
FROM reachable GROUP BY facility_id
