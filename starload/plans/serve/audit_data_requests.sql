WITH sizes AS (
    SELECT request_id, count(*) AS matching,
           count(*) FILTER (place - row_offset BETWEEN 1 AND row_limit) AS on_page
    FROM @request_results GROUP BY request_id
)
SELECT request_id, verdict,
       CASE verdict WHEN 'ok' THEN coalesce(matching, 0) END AS matching_rows,
       CASE verdict WHEN 'ok' THEN coalesce(on_page, 0) END AS page_rows
FROM @judged_requests LEFT JOIN sizes USING (request_id)
