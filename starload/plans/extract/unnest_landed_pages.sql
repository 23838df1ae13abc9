SELECT response_id, record_no, false AS corrupt,
       period, facility, facility_name, generator, outage, outage_units
FROM @page_elements
UNION ALL BY NAME
SELECT response_id, true AS corrupt FROM @page_outlines WHERE status = 200 AND NOT is_json
