SELECT facility AS facility_id, arg_max_null(facility_name, seq) AS plant_name
FROM facility_feed WHERE facility IS NOT NULL GROUP BY facility
