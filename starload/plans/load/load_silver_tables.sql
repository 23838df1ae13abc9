SELECT dataset, seq, period, facility, facility_name, generator,
       @outage_as_number AS outage, outage_units
FROM @raw_feed_rows
