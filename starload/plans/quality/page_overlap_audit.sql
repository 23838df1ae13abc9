WITH used AS (SELECT * FROM @last_answers WHERE readable),
totals AS (
    SELECT run_id, count(*) AS pages, sum(page_records)::BIGINT AS records,
           min(total) AS min_total, max(total) AS max_total
    FROM used GROUP BY run_id
), readings AS (
    SELECT run_id, count(DISTINCT page_offset) AS on_pages
    FROM @page_elements SEMI JOIN used USING (response_id)
    GROUP BY run_id, period, facility, generator
)
SELECT run_id, pages, records, count(on_pages) AS distinct_keys,
       count(*) FILTER (on_pages > 1) AS overlap_keys, min_total, max_total,
       max_total - least(max_total, count(on_pages)) AS shortfall
FROM totals LEFT JOIN readings USING (run_id)
GROUP BY run_id, pages, records, min_total, max_total
