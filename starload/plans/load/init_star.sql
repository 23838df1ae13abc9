SELECT table_name, column_name, column_no,
       CASE column_name WHEN 'period' THEN 'date' WHEN 'outage' THEN 'double'
                        ELSE 'string' END AS data_type,
       table_rows
FROM (
    SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
    FROM (
        SELECT 'dim_facilities', ['facility_id', 'plant_name'], count(*) FROM dim_facilities
        UNION ALL
        SELECT 'fact_facility_outages', ['period', 'facility_id', 'outage'], count(*)
        FROM fact_facility_outages
        UNION ALL
        SELECT 'fact_generator_outages', ['period', 'facility_id', 'generator', 'outage'], 0
        UNION ALL
        SELECT 'fact_us_outages', ['period', 'outage'], 0
    ) gold (table_name, names, table_rows)
)
