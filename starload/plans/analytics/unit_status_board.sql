WITH backwards AS (
    SELECT *, count(DISTINCT outage > 0) OVER later AS states_since
    FROM @known_unit_readings
    WINDOW later AS (PARTITION BY facility_id, generator ORDER BY period DESC)
), spells AS (
    SELECT facility_id, generator, max(period) AS last_period,
           arg_max(outage, period) AS last_outage, min(period) AS state_since
    FROM backwards WHERE states_since = 1 GROUP BY ALL
)
SELECT facility_id, generator, plant_name,
       CASE WHEN last_outage > 0 THEN 'out' WHEN last_outage <= 0 THEN 'clear'
            ELSE 'unknown' END AS unit_state,
       last_period, last_outage, state_since,
       (SELECT max(period) FROM fact_generator_outages) - last_period AS stale_days
FROM (SELECT DISTINCT facility_id, generator FROM fact_generator_outages)
LEFT JOIN spells USING (facility_id, generator)
LEFT JOIN dim_facilities USING (facility_id)
