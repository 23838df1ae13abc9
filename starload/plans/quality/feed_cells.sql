-- Every non-null text value of every record of the three feeds.
SELECT feed, seq, column_name, value
FROM (SELECT DISTINCT * FROM @raw_feed_rows)
UNPIVOT (
    value FOR column_name IN (period, facility, facility_name, generator, outage, outage_units)
)
