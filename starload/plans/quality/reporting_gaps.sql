WITH calendar AS (
    SELECT facility_id, generator,
           unnest(generate_series(min(period), max(period), INTERVAL 1 DAY))::DATE AS period
    FROM fact_generator_outages GROUP BY facility_id, generator
), lacking AS (
    SELECT calendar.*, fact.period IS NULL AS is_absent,
           calendar.period - (row_number() OVER unit)::INT AS gap
    FROM calendar LEFT JOIN fact_generator_outages fact USING (facility_id, generator, period)
    WHERE NOT coalesce(isfinite(outage), false)
    WINDOW unit AS (PARTITION BY facility_id, generator ORDER BY period)
)
SELECT facility_id, generator, min(period) AS gap_start, max(period) AS gap_end,
       count(*) AS gap_days, count(*) FILTER (is_absent) AS absent_days
FROM lacking GROUP BY facility_id, generator, gap
