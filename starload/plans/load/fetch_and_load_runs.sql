WITH RECURSIVE rules AS (SELECT false AS checks_empty_pages),
tried AS (
    SELECT pages.* REPLACE (coalesce(runs.dataset, 'facility-nuclear-outages') AS dataset)
    FROM api_pages pages JOIN refresh_runs runs USING (run_id)
    WHERE has_key AND coalesce(runs.dataset IN
        ('facility-nuclear-outages', 'generator-nuclear-outages', 'us-nuclear-outages'), true)
    WINDOW request AS (PARTITION BY run_id, page_offset ORDER BY response_id)
    QUALIFY row_number() OVER request <= 2
        AND coalesce(lag(status) OVER request IN (500, 502, 503, 504), true)
), strides AS (
    SELECT run_id, page_offset, greatest(arg_max(page_length, response_id), 1) AS stride
    FROM tried GROUP BY run_id, page_offset
), route AS (
    SELECT DISTINCT run_id, 0::BIGINT AS page_offset FROM tried
    UNION ALL
    SELECT run_id, page_offset + stride FROM route JOIN strides USING (run_id, page_offset)
), on_route AS (
    SELECT tried.* FROM tried JOIN route USING (run_id, page_offset)
), stops AS (
    WITH api_pages AS (SELECT * FROM on_route)
    SELECT run_id, page_offset AS stop_offset FROM @run_stops
), received AS (
    SELECT run_id, count(*) AS answers FROM on_route LEFT JOIN stops USING (run_id)
    WHERE page_offset <= coalesce(stop_offset, page_offset) GROUP BY run_id
), kept AS (
    WITH api_pages AS (SELECT * FROM on_route) SELECT * FROM @kept_records
), winners AS (
    SELECT run_id, @outage_as_number AS figure FROM kept WHERE run_id NOT IN @refused_runs
    QUALIFY row_number() OVER (
        PARTITION BY run_id, period,
                     CASE WHEN dataset <> 'us-nuclear-outages' THEN facility END,
                     CASE WHEN dataset = 'generator-nuclear-outages' THEN generator END
        ORDER BY page_offset DESC, record_no DESC
    ) = 1
)
SELECT run_id, coalesce(answers, 0) AS answers, readings IS NOT NULL AS loaded,
       coalesce(readings, 0) AS fact_rows, coalesce(figures, 0) AS outage_sum
FROM refresh_runs
LEFT JOIN received USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS readings, sum(figure) AS figures FROM winners GROUP BY run_id)
    USING (run_id)
