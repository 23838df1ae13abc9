SELECT response_id, record_no, dataset, period, facility, facility_name, generator,
       @outage_as_number AS outage, outage_units
FROM @page_elements
QUALIFY bool_and(lacking = []) OVER (PARTITION BY response_id)
