SELECT row_number() OVER (ORDER BY period DESC, generator) - 200 AS row_no,
       period, plant_name, generator, outage
FROM @generator_outages WHERE facility_id = '730' QUALIFY row_no BETWEEN 1 AND 100
