SELECT period, facility_id, outage, seq FROM @latest_readings WHERE feed = 'facility_feed'
