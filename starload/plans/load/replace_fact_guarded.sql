WITH candidates AS (
    SELECT * FROM @feed_records
    QUALIFY feed = 'national_feed'
         OR seq = max(seq) OVER (PARTITION BY feed, period, facility_id, generator)
), judged AS (
    SELECT feed, outage,
           coalesce(
               fault IN ('bad_period', 'null_key')
               OR count(*) OVER (PARTITION BY feed, period, facility_id, generator) > 1
               OR feed <> 'national_feed'
                   AND facility_id NOT IN (SELECT facility_id FROM dim_facilities)
               OR length(rtrim(facility_id, ' ')) > 50 OR length(rtrim(generator, ' ')) > 100,
               false
           ) AS violates
    FROM candidates
), offers AS (
    SELECT feed, table_name,
           count(*) FILTER (NOT violates) AS good, count(*) FILTER (violates) AS bad,
           sum(outage) FILTER (NOT violates) AS new_sum
    FROM @fact_of_feed LEFT JOIN judged USING (feed) GROUP BY ALL
), before AS (
    SELECT feed, count(*) AS old_rows, sum(outage) FILTER (isfinite(outage)) AS old_sum
    FROM @stored_facts GROUP BY feed
)
SELECT table_name, attempt,
       good > 0 AND (bad = 0 OR attempt = 2) AS published,
       CASE attempt WHEN 1 THEN good + bad ELSE good END AS offered_rows,
       CASE attempt WHEN 1 THEN bad ELSE 0 END AS violating_rows,
       CASE WHEN published THEN good ELSE coalesce(old_rows, 0) END AS table_rows,
       CASE WHEN published THEN new_sum ELSE old_sum END AS outage_sum
FROM (SELECT *, unnest([1, 2]) AS attempt FROM offers) LEFT JOIN before USING (feed)
