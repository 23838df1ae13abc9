-- The answer that counts for each request, with its run's records up to and including it.
SELECT *, sum(page_records) OVER (PARTITION BY run_id ORDER BY page_offset) AS records_so_far
FROM (
    SELECT * FROM @page_outlines
    QUALIFY response_id = max(response_id) OVER (PARTITION BY run_id, page_offset)
)
