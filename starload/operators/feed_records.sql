-- The records of all three feeds, each once, typed and under their gold names.
SELECT feed, seq, received_at, generator,
       facility AS facility_id, facility_name AS plant_name,
       period AS raw_period, outage AS raw_outage,
       @period_as_date AS period, @outage_as_number AS outage, @record_fault AS fault
FROM (SELECT DISTINCT * FROM @raw_feed_rows)
