WITH pages AS (
    SELECT *,
           CASE WHEN status = 403 AND is_json THEN 'auth'
                WHEN NOT readable THEN 'error'
                WHEN page_records = 0 THEN 'empty'
                WHEN bad_total THEN 'bad_total'
                WHEN records_so_far >= coalesce(total, 0) THEN 'total'
                WHEN page_records < page_length THEN 'short'
                WHEN page_offset + page_length >= 5000 THEN 'cap' END AS reason
    FROM @last_answers
), stops AS (
    SELECT DISTINCT ON (run_id) run_id, reason AS stop_reason, page_offset AS stop_offset
    FROM pages WHERE reason IS NOT NULL ORDER BY run_id, page_offset
), judged AS (
    SELECT *,
           CASE WHEN stop_reason IS NULL THEN true
                WHEN stop_reason IN ('auth', 'bad_total') THEN false
                WHEN stop_reason IN ('error', 'empty') THEN page_offset < stop_offset
                ELSE page_offset <= stop_offset END AS kept
    FROM pages LEFT JOIN stops USING (run_id)
)
SELECT run_id, coalesce(stop_reason, 'unfinished') AS stop_reason, stop_offset,
       count(*) FILTER (kept) AS pages_kept,
       coalesce(sum(page_records) FILTER (kept), 0)::BIGINT AS records_kept,
       count(*) FILTER (page_offset > stop_offset) AS pages_ignored
FROM judged GROUP BY ALL
