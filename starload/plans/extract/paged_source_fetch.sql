WITH tried AS (
    SELECT *, row_number() OVER request AS attempts
    FROM @page_outlines
    WHERE run_id IN (SELECT run_id FROM refresh_runs WHERE has_key)
    WINDOW request AS (PARTITION BY run_id, page_offset ORDER BY response_id)
    QUALIFY attempts = 1
         OR attempts = 2 AND coalesce(lag(status) OVER request IN (500, 502, 503, 504), true)
)
SELECT run_id, page_offset, attempts, status,
       CASE WHEN readable THEN page_records END AS records,
       CASE WHEN readable AND NOT bad_total THEN coalesce(total, 0) END AS total,
       CASE WHEN status = 403 AND is_json
            THEN coalesce(document ->> '$.error.message', 'Invalid API Key') END AS error_message
FROM tried
QUALIFY attempts = max(attempts) OVER (PARTITION BY run_id, page_offset)
