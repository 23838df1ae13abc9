SELECT time_bucket(INTERVAL 15 MINUTES, fetched_at) - to_minutes(minutes_back) AS window_start,
       dataset, count(*) AS responses, count(*) FILTER (status IS NULL) AS timeouts,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (status = 403) AS auth_errors, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status IS DISTINCT FROM 200) / count(*) AS failure_share
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM api_pages)
GROUP BY ALL
