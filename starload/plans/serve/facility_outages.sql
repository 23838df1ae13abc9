SELECT period, facility_id, plant_name, outage
FROM fact_facility_outages JOIN dim_facilities USING (facility_id)
