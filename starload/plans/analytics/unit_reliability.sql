WITH known AS @known_unit_readings,
years AS (
    SELECT facility_id, generator, year(period) AS period_year, count(*) AS known_days,
           count(*) FILTER (today.outage > 0) AS outage_days,
           count(*) FILTER (today.outage > 0 AND yesterday.outage <= 0) AS outage_starts
    FROM known today
    LEFT JOIN (SELECT * REPLACE (period + 1 AS period) FROM known) yesterday
    USING (period, facility_id, generator)
    GROUP BY ALL
)
SELECT facility_id, generator, period_year, known_days, outage_days,
       (known_days - outage_days) / known_days AS availability, outage_starts,
       (known_days - outage_days) / nullif(outage_starts, 0) AS mean_days_between,
       rank() OVER (PARTITION BY period_year ORDER BY availability DESC) AS fleet_rank
FROM years
