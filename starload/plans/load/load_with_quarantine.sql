SELECT seq, coalesce(fault, 'superseded') AS reason,
       raw_period AS period, facility_id AS facility, generator, raw_outage AS outage,
       CASE WHEN fault IS NULL THEN max(seq) OVER reading END AS winner_seq
FROM @feed_records
WHERE feed = 'generator_feed'
WINDOW reading AS (PARTITION BY fault, raw_period, facility_id, generator)
QUALIFY fault IS NOT NULL OR seq < winner_seq
