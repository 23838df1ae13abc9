WITH readings AS (
    SELECT facility_id, min(received_at)::DATE - period AS delay
    FROM @unit_records GROUP BY period, facility_id, generator
)
SELECT facility_id, count(*) AS readings, count(*) FILTER (delay > 1) AS late_readings,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM readings GROUP BY facility_id
