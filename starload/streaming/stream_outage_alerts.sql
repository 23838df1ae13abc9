SELECT facility_id, period, CASE WHEN outage > 0 THEN 'started' ELSE 'ended' END AS alert,
       lag(period) OVER plant AS previous_period, outage
FROM @build_fact_facility WHERE outage IS NOT NULL
WINDOW plant AS (PARTITION BY facility_id ORDER BY period)
QUALIFY (outage > 0) <> (lag(outage) OVER plant > 0)
