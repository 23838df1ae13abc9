SELECT row_number() OVER (ORDER BY facility_id, generator) AS row_no, *
FROM @generator_outages WHERE period = '2024-10-15' QUALIFY row_no <= 1000
