WITH known AS @known_plant_readings,
calendar AS (
    SELECT facility_id,
           unnest(generate_series(min(period), max(period), INTERVAL 1 DAY))::DATE AS period
    FROM known GROUP BY facility_id
)
SELECT calendar.*,
       CASE WHEN earlier.period = later.period THEN earlier.outage
            ELSE earlier.outage + (later.outage - earlier.outage)
                 * (calendar.period - earlier.period) / (later.period - earlier.period)
       END AS outage,
       earlier.period < later.period AS filled
FROM calendar
ASOF JOIN known earlier
  ON calendar.facility_id = earlier.facility_id AND calendar.period >= earlier.period
ASOF JOIN known later
  ON calendar.facility_id = later.facility_id AND calendar.period <= later.period
