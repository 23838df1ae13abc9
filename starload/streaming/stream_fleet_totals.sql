SELECT period, count(*) AS units, count(*) FILTER (outage > 0) AS units_out,
       count(*) FILTER (outage IS NULL) AS units_unknown,
       sum(outage) AS outage_sum, max(outage) AS peak_outage
FROM @build_fact_generator GROUP BY period
