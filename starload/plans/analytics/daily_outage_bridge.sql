WITH known AS @known_unit_readings,
pairs AS (
    SELECT period, today.outage AS after, yesterday.outage AS before
    FROM known today
    FULL JOIN (SELECT * REPLACE (period + 1 AS period) FROM known) yesterday
        USING (facility_id, generator, period)
)
SELECT period,
       coalesce(sum(before), 0) AS opening_mw,
       coalesce(sum(after) FILTER (before IS NULL), 0) AS joined_mw,
       coalesce(-sum(before) FILTER (after IS NULL), 0) AS dropped_mw,
       coalesce(sum(after - before) FILTER (before <= 0 AND after > 0), 0) AS went_out_mw,
       coalesce(sum(after - before) FILTER (before > 0 AND after <= 0), 0) AS came_back_mw,
       coalesce(sum(after - before) FILTER ((before > 0) = (after > 0)), 0) AS moved_mw,
       coalesce(sum(after), 0) AS closing_mw
FROM pairs GROUP BY period HAVING period <= (SELECT max(period) FROM fact_generator_outages)
