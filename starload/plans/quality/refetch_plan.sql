WITH lacking AS (
    SELECT facility_id, unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY))::DATE AS day
    FROM @reporting_gaps
), days AS (
    SELECT facility_id, day, count(*) AS units,
           day - (row_number() OVER (PARTITION BY facility_id ORDER BY day))::INT AS stretch
    FROM lacking GROUP BY facility_id, day
)
SELECT facility_id, min(day) AS first_day, max(day) AS last_day,
       sum(units)::BIGINT AS lacking_readings, max(units) AS peak_units
FROM days GROUP BY facility_id, stretch
