SELECT period, facility_id, plant_name, generator, outage
FROM fact_generator_outages JOIN dim_facilities USING (facility_id)
