-- Per feed and key, the latest record that the gold tables can take, under its plant's last name.
SELECT feed, seq, period, facility_id, generator, outage,
       first_value(plant_name) OVER (PARTITION BY feed, facility_id ORDER BY seq DESC) AS plant_name
FROM @feed_records
WHERE fault IS NULL
QUALIFY seq = max(seq) OVER (PARTITION BY feed, period, facility_id, generator)
