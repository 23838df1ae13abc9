WITH named AS (
    SELECT facility_id, period, arg_max(plant_name, seq) AS plant_name
    FROM @feed_records
    WHERE feed = 'facility_feed' AND period IS NOT NULL AND facility_id IS NOT NULL
      AND plant_name <> ''
    GROUP BY facility_id, period
), changes AS (
    SELECT *, count(*) OVER (PARTITION BY facility_id ORDER BY period DESC) AS days_left
    FROM named
    QUALIFY plant_name IS DISTINCT FROM
            lag(plant_name) OVER (PARTITION BY facility_id ORDER BY period)
)
SELECT facility_id, row_number() OVER plant AS version_no, plant_name, period AS valid_from,
       lead(period) OVER plant AS valid_to,
       days_left - lead(days_left, 1, 0) OVER plant AS named_days
FROM changes WINDOW plant AS (PARTITION BY facility_id ORDER BY period)
