SELECT place // 1000 * 1000 AS page_offset, place % 1000 + 1 AS row_no, * EXCLUDE (place)
FROM (
    SELECT *, row_number() OVER (ORDER BY period DESC, facility_id, generator) - 1 AS place
    FROM @generator_outages
)
