SELECT period, facility_id, generator, outage,
       count(*) OVER earlier AS units_dropped,
       coalesce(sum(outage) OVER earlier, 0) AS outage_dropped
FROM @build_fact_generator
WINDOW earlier AS (
    PARTITION BY period, facility_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY seq = max(seq) OVER (PARTITION BY period, facility_id)
