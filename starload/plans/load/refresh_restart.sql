WITH fresh AS (SELECT * FROM @latest_loadable_readings WHERE feed = 'generator_feed'),
visible AS (
    SELECT 'stopped' AS phase, period, facility_id, outage FROM fact_generator_outages
    UNION ALL
    SELECT 'restarted', period, facility_id, outage FROM fresh
    UNION ALL
    SELECT 'restarted', period, facility_id, outage FROM fact_generator_outages
    WHERE NOT EXISTS (SELECT * FROM fresh)
)
SELECT phase, facility_id, plant_name, count(period) AS fact_rows, max(period) AS last_period,
       sum(outage) FILTER (isfinite(outage)) AS outage_sum
FROM (SELECT *, unnest(['stopped', 'restarted']) AS phase FROM @plants_after_unit_load)
LEFT JOIN visible USING (phase, facility_id)
GROUP BY ALL
