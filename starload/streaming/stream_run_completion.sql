SELECT run_id, count(*) AS pages, count(*) FILTER (NOT readable) AS failed_pages,
       sum(page_records)::BIGINT AS records, max(total) AS total,
       coalesce(sum(page_records) >= max(total), false) AS is_complete,
       CASE WHEN NOT is_complete THEN coalesce(
           min(page_offset) FILTER (NOT readable), arg_max(page_offset + page_length, page_offset)
       ) END AS resume_offset
FROM @last_answers GROUP BY run_id
