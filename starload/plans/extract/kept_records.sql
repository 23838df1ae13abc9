-- The records that their runs keep under the paging rules, with every record's keys checked.
-- `rules` says whether the total of an empty page counts.
WITH elements AS @page_elements,
pages AS (
    SELECT *,
           coalesce(status = 403 AND is_json, false)
               OR bad_total AND (page_records > 0 OR (SELECT checks_empty_pages FROM rules))
               OR response_id IN (SELECT response_id FROM elements WHERE lacking <> []) AS discards,
           page_records = 0 OR page_records < page_length
               OR records_so_far >= coalesce(total, 0) AS ends
    FROM @last_answers
), pages_read AS (
    SELECT * FROM pages
    QUALIFY count(*) FILTER (discards OR ends) OVER (
        PARTITION BY run_id ORDER BY page_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) = 0
)
SELECT *, @record_fault AS fault
FROM elements
WHERE response_id IN (SELECT response_id FROM pages_read)
  AND run_id NOT IN (SELECT run_id FROM pages_read WHERE discards)
