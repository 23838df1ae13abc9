WITH records AS (
    SELECT facility_id, received_at,
           received_at > lag(received_at) OVER plant + INTERVAL 48 HOURS AS after_silence
    FROM @feed_records WHERE feed = 'generator_feed' AND facility_id IS NOT NULL
    WINDOW plant AS (PARTITION BY facility_id ORDER BY received_at)
)
SELECT facility_id, min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) AS records
FROM (
    SELECT *, count(*) FILTER (after_silence)
                  OVER (PARTITION BY facility_id ORDER BY received_at) AS session_no
    FROM records
)
GROUP BY facility_id, session_no
