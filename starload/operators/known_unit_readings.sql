SELECT * FROM fact_generator_outages WHERE isfinite(outage)
