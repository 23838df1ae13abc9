SELECT run_id, dataset, page_offset, reason, status,
       CASE WHEN reason = 'auth' THEN coalesce(document ->> '$.error.message', 'Invalid API Key')
            WHEN reason IN ('http_error', 'corrupt') THEN body END AS message,
       (records_so_far - page_records)::BIGINT AS records_before
FROM @run_stops
WHERE reason IS NOT NULL
