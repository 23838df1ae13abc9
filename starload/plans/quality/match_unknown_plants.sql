WITH reported AS (
    SELECT facility AS facility_id, nullif(lower(trim(facility_name, ' ')), '') AS name,
           count(*) AS feed_rows
    FROM @raw_feed_rows
    WHERE facility IS NOT NULL AND facility NOT IN (SELECT facility_id FROM dim_facilities)
    GROUP BY ALL
), strangers AS (
    SELECT facility_id, sum(feed_rows)::BIGINT AS feed_rows,
           first(name ORDER BY name IS NULL, feed_rows DESC, name) AS name
    FROM reported GROUP BY facility_id
), matches AS (
    SELECT strangers.facility_id, known.facility_id AS known_id, 'spelling' AS matched_by
    FROM strangers JOIN dim_facilities known
      ON regexp_replace(lower(trim(strangers.facility_id, ' ')), '(?s)^0+(.)', '\1')
       = regexp_replace(lower(trim(known.facility_id, ' ')), '(?s)^0+(.)', '\1')
    UNION ALL
    SELECT strangers.facility_id, known.facility_id, 'name'
    FROM strangers JOIN dim_facilities known ON name = lower(trim(plant_name, ' '))
), best AS (
    SELECT facility_id, matched_by, min(known_id) AS suggested_id, count(*) AS candidates
    FROM matches WHERE matched_by IS NOT NULL GROUP BY facility_id, matched_by
    QUALIFY matched_by = max(matched_by) OVER (PARTITION BY facility_id)
)
SELECT facility_id, feed_rows, suggested_id, matched_by, coalesce(candidates, 0) AS candidates
FROM strangers LEFT JOIN best USING (facility_id)
