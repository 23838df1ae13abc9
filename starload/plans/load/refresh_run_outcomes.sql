WITH rules AS (SELECT true AS checks_empty_pages),
runs AS (
    SELECT run_id, has_key, coalesce(dataset, 'facility-nuclear-outages') AS dataset
    FROM refresh_runs
), pages_of_runs AS (
    SELECT pages.* REPLACE (runs.dataset AS dataset) FROM api_pages pages JOIN runs USING (run_id)
), kept AS (
    WITH api_pages AS (SELECT * FROM pages_of_runs) SELECT * FROM @kept_records
), stops AS (
    WITH api_pages AS (SELECT * FROM pages_of_runs)
    SELECT DISTINCT ON (run_id) run_id,
           coalesce(status = 403 AND is_json, false) OR bad_total OR response_id IN
               (SELECT response_id FROM @page_elements WHERE lacking <> []) AS rejects
    FROM @last_answers
    WHERE rejects OR page_records < page_length OR records_so_far >= coalesce(total, 0)
    ORDER BY run_id, page_offset
), outcomes AS (
    SELECT run_id, dataset, kept_count,
           CASE WHEN dataset NOT IN
                    ('facility-nuclear-outages', 'generator-nuclear-outages', 'us-nuclear-outages')
                    THEN 'unknown_dataset'
                WHEN NOT has_key THEN 'no_key'
                WHEN rejects THEN 'rejected'
                WHEN kept_count IS NULL THEN 'empty'
                WHEN run_id IN @refused_runs THEN 'refused'
                ELSE 'loaded' END AS outcome
    FROM runs
    LEFT JOIN stops USING (run_id)
    LEFT JOIN (SELECT run_id, count(*) AS kept_count FROM kept GROUP BY run_id) USING (run_id)
)
SELECT run_id, dataset, outcome,
       CASE WHEN outcome IN ('refused', 'loaded') THEN kept_count ELSE 0 END AS records,
       max(run_id) FILTER (outcome = 'loaded')
           OVER (PARTITION BY dataset ORDER BY run_id) AS live_run_id
FROM outcomes
