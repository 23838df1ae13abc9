WITH fresh AS @build_fact_facility
SELECT period, facility_id, outage, seq AS source_seq FROM fresh
UNION ALL BY NAME
SELECT * FROM fact_facility_outages ANTI JOIN fresh USING (period, facility_id)
