-- Every element of every readable page: its six fields and the required keys that it lacks.
SELECT *,
       element ->> '$.period' AS period,
       element ->> '$.facility' AS facility,
       element ->> '$.facilityName' AS facility_name,
       element ->> '$.generator' AS generator,
       element ->> '$.outage' AS outage,
       element ->> '$."outage-units"' AS outage_units,
       list_filter(
           CASE dataset WHEN 'us-nuclear-outages' THEN ['outage', 'period']
                        ELSE ['facility', 'outage', 'period'] END,
           lambda name: NOT coalesce(list_contains(json_keys(element), name), false)
       ) AS lacking
FROM (
    SELECT response_id, run_id, page_offset, dataset, fetched_at,
           unnest(elements) AS element, generate_subscripts(elements, 1) - 1 AS record_no
    FROM @page_outlines
)
