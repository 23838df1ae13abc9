WITH rules AS (SELECT false AS checks_empty_pages)
SELECT run_id, page_offset, record_no, dataset,
       period, facility, facility_name, generator, outage, outage_units
FROM @kept_records
