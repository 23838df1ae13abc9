SELECT row_number() OVER (ORDER BY period DESC, facility_id) AS row_no, *
FROM @facility_outages QUALIFY row_no <= 100
