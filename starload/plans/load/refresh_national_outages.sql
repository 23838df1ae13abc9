WITH fresh AS (SELECT * FROM @refreshed_readings WHERE dataset = 'us-nuclear-outages')
SELECT period, outage FROM fresh
UNION ALL
SELECT period, outage FROM fact_us_outages WHERE NOT EXISTS (SELECT * FROM fresh)
