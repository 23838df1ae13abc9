SELECT period, facility_id, generator,
       CASE WHEN known.period IS NULL THEN 'insert'
            WHEN fresh.period IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       known.outage AS old_outage, fresh.outage AS new_outage
FROM fact_generator_outages known
FULL JOIN @build_fact_generator fresh USING (period, facility_id, generator)
WHERE change_type <> 'update' OR known.outage IS DISTINCT FROM fresh.outage
