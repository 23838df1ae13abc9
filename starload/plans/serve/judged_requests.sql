-- Each request with its defaults filled in, and its verdict.
SELECT *, @period_as_date AS day,
       CASE WHEN row_limit NOT BETWEEN 1 AND 1000 OR row_offset < 0 THEN 'bad_paging'
            WHEN dataset NOT IN ('facility-nuclear-outages', 'generator-nuclear-outages',
                                 'us-nuclear-outages', 'dim_facilities') THEN 'unknown_dataset'
            WHEN dataset = 'dim_facilities' AND period IS NOT NULL THEN 'bad_filter'
            WHEN dataset = 'us-nuclear-outages' AND plant IS NOT NULL THEN 'bad_filter'
            WHEN period IS NOT NULL AND @period_as_date IS NULL THEN 'bad_period'
            ELSE 'ok' END AS verdict
FROM (
    SELECT request_id, coalesce(dataset, 'facility-nuclear-outages') AS dataset,
           nullif(period, '') AS period,
           nullif(nullif(facility_id, ''), 'facility-nuclear-outages') AS plant,
           coalesce(row_limit, 100) AS row_limit, coalesce(row_offset, 0) AS row_offset
    FROM data_requests
)
