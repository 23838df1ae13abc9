SELECT * FROM fact_facility_outages WHERE isfinite(outage)
