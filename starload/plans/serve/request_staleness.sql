WITH requests AS (
    SELECT request_id, day, plant, requested_at,
           CASE judged.dataset WHEN 'facility-nuclear-outages' THEN 'facility_feed'
                               WHEN 'generator-nuclear-outages' THEN 'generator_feed'
                               WHEN 'us-nuclear-outages' THEN 'national_feed' END AS feed
    FROM @judged_requests judged JOIN data_requests USING (request_id)
    WHERE feed IS NOT NULL AND (judged.period IS NULL OR day IS NOT NULL)
      AND (feed <> 'national_feed' OR plant IS NULL)
), winners AS (
    SELECT request_id, feed, period, facility_id, generator, arg_max_null(outage, seq) AS outage
    FROM requests JOIN @feed_records USING (feed)
    WHERE coalesce(fault, 'too_long') = 'too_long' AND received_at <= requested_at
      AND coalesce(period = day, true) AND coalesce(facility_id = plant, true)
    GROUP BY request_id, feed, period, facility_id, generator
)
SELECT request_id,
       count(winners.period) - count(fact.period) AS missing_rows,
       count(fact.period) FILTER (winners.outage IS DISTINCT FROM fact.outage) AS outdated_rows,
       max(winners.period) AS newest_period
FROM requests
LEFT JOIN winners USING (request_id)
LEFT JOIN @stored_facts fact
    ON fact.feed = winners.feed AND fact.period = winners.period
   AND fact.facility_id IS NOT DISTINCT FROM winners.facility_id
   AND fact.generator IS NOT DISTINCT FROM winners.generator
GROUP BY request_id
