SELECT period, outage FROM fact_us_outages
