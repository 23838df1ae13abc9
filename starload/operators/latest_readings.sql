-- Per feed and whole key, the record with the highest seq.
SELECT * FROM @feed_records
WHERE fault IS NULL OR fault = 'too_long'
QUALIFY seq = max(seq) OVER (PARTITION BY feed, period, facility_id, generator)
