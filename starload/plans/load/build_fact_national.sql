SELECT period, outage, seq FROM @latest_readings WHERE feed = 'national_feed'
