SELECT period, facility_id, generator, outage, seq
FROM @latest_readings WHERE feed = 'generator_feed'
