SELECT feed, facility_id, count(*) AS records,
       min(period) AS first_period, max(period) AS last_period
FROM @feed_records ANTI JOIN dim_facilities USING (facility_id)
WHERE facility_id IS NOT NULL GROUP BY ALL
