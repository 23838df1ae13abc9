SELECT feed, outage_units, count(*) AS records, sum(figure) AS loaded_mw,
       CASE WHEN lower(trim(outage_units, ' ')) IN ('kilowatts', 'kw') THEN 0.999 * loaded_mw
            WHEN lower(trim(outage_units, ' ')) IN ('megawatts', 'mw') THEN 0 * loaded_mw
            WHEN lower(trim(outage_units, ' ')) IN ('gigawatts', 'gw') THEN -999 * loaded_mw
       END AS excess_mw
FROM (SELECT DISTINCT *, @outage_as_number AS figure FROM @raw_feed_rows)
SEMI JOIN @latest_loadable_readings USING (feed, seq)
WHERE outage_units IS DISTINCT FROM 'megawatts'
GROUP BY feed, outage_units
