-- Each run of consecutive outage days of a unit, and whether the days around it were seen clear.
WITH known AS @known_unit_readings,
episodes AS (
    SELECT facility_id, generator, min(period) AS start_period, max(period) AS end_period,
           count(*) AS outage_days, max(outage) AS peak_outage, 24 * sum(outage) AS lost_mwh
    FROM (
        SELECT *, period - (row_number() OVER unit)::INT AS episode
        FROM known WHERE outage > 0
        WINDOW unit AS (PARTITION BY facility_id, generator ORDER BY period)
    )
    GROUP BY facility_id, generator, episode
)
SELECT *,
       (facility_id, generator, start_period - 1) IN
           (SELECT (facility_id, generator, period) FROM known) AS onset_seen,
       (facility_id, generator, end_period + 1) IN
           (SELECT (facility_id, generator, period) FROM known) AS recovered
FROM episodes
