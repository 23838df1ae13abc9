WITH records AS @feed_records,
untyped AS (
    SELECT feed, seq, 'period' AS column_name, raw_period AS raw_value
    FROM records WHERE period IS NULL
    UNION ALL
    SELECT feed, seq, 'outage', raw_outage FROM records WHERE outage IS NULL
)
SELECT feed, column_name, raw_value, count(*) AS records, min(seq) AS first_seq
FROM untyped WHERE raw_value IS NOT NULL GROUP BY ALL
