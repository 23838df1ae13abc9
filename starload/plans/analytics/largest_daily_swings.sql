WITH known AS @known_unit_readings,
changes AS (
    SELECT today.*, round(today.outage - yesterday.outage, 3) AS change_mw,
           CASE WHEN change_mw > 0 THEN 'rise' ELSE 'fall' END AS direction
    FROM known today
    JOIN (SELECT * REPLACE (period + 1 AS period) FROM known) yesterday
    USING (period, facility_id, generator)
)
SELECT period, direction,
       row_number() OVER (
           PARTITION BY period, direction ORDER BY abs(change_mw) DESC, facility_id, generator
       ) AS rank_no,
       facility_id, generator, plant_name, outage, change_mw
FROM changes LEFT JOIN dim_facilities USING (facility_id)
WHERE change_mw <> 0 QUALIFY rank_no <= 5
