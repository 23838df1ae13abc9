WITH records AS (SELECT *, unnest([2, 7, 30]) AS lag_days FROM @unit_records),
winners AS (
    SELECT * FROM records WHERE received_at < period + lag_days
    QUALIFY seq = max(seq) OVER (PARTITION BY period, lag_days, facility_id, generator)
)
SELECT period, lag_days, count(seq) AS units, sum(outage) AS outage_sum
FROM (SELECT DISTINCT period, lag_days FROM records) LEFT JOIN winners USING (period, lag_days)
GROUP BY ALL
