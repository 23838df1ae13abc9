WITH fresh AS (
    SELECT period, facility_id, generator, outage
    FROM @build_fact_generator SEMI JOIN dim_facilities USING (facility_id)
    WHERE period BETWEEN '2024-09-15' AND '2024-11-30'
)
SELECT * FROM fresh
UNION ALL BY NAME
SELECT * FROM fact_generator_outages
WHERE period NOT BETWEEN '2024-09-15' AND '2024-11-30' OR NOT EXISTS (SELECT * FROM fresh)
