-- The page that ends each run, with the fault, if any, for which it does.
SELECT DISTINCT ON (run_id) *,
       CASE WHEN status = 403 AND is_json THEN 'auth'
            WHEN status IS NULL THEN 'timeout'
            WHEN status <> 200 THEN 'http_error'
            WHEN NOT is_json THEN 'corrupt'
            WHEN incomplete THEN 'missing_keys'
            WHEN page_records > 0 AND bad_total THEN 'bad_total' END AS reason
FROM @last_answers
LEFT JOIN (SELECT DISTINCT response_id, true AS incomplete FROM @page_elements WHERE lacking <> [])
    USING (response_id)
WHERE reason IS NOT NULL OR page_records = 0 OR page_records < page_length
   OR records_so_far >= coalesce(total, 0)
ORDER BY run_id, page_offset
