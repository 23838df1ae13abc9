SELECT request_id, place - row_offset AS row_no, period, facility_id, plant_name, generator, outage
FROM @request_results WHERE row_no BETWEEN 1 AND row_limit
