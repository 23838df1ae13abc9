SELECT row_number() OVER (ORDER BY plant_name NULLS LAST, facility_id) AS row_no,
       facility_id, plant_name
FROM dim_facilities
