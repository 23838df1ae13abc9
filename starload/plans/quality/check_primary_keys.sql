SELECT feed, period, facility_id, generator,
       CASE WHEN bool_or(fault IN ('bad_period', 'null_key')) THEN 'null_key'
            WHEN count(*) > 1 THEN 'duplicate' END AS problem,
       count(*) AS records, max(seq) AS last_seq
FROM @feed_records GROUP BY ALL HAVING problem IS NOT NULL
