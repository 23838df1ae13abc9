-- Per dataset and key, the last record of the sound runs, under its plant's last name.
WITH rules AS (SELECT true AS checks_empty_pages),
kept AS @kept_records,
sound AS (
    SELECT *, row_number() OVER (ORDER BY run_id, page_offset, record_no) AS place
    FROM kept WHERE run_id NOT IN @refused_runs
)
SELECT dataset, @period_as_date AS period, facility AS facility_id, generator,
       first_value(facility_name) OVER plant AS plant_name, @outage_as_number AS outage
FROM sound
WINDOW plant AS (PARTITION BY dataset, facility ORDER BY place DESC)
QUALIFY place = max(place) OVER (
    PARTITION BY dataset, sound.period,
                 CASE WHEN dataset <> 'us-nuclear-outages' THEN facility END,
                 CASE WHEN dataset = 'generator-nuclear-outages' THEN generator END
)
