SELECT facility_id, generator, start_period, end_period, plant_name,
       outage_days, peak_outage, lost_mwh, recovered
FROM @unit_episodes LEFT JOIN dim_facilities USING (facility_id)
