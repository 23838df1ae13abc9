SELECT response_id, record_no, run_id, array_to_string(lacking, ',') AS missing_keys
FROM @page_elements WHERE lacking <> []
