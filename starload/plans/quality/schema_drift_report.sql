SELECT dataset, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       count(*) AS records, count(DISTINCT run_id) AS runs,
       min(fetched_at)::DATE AS first_seen, max(fetched_at)::DATE AS last_seen,
       field.key IN ('period', 'facility', 'facilityName', 'generator', 'outage', 'outage-units')
           AS in_schema
FROM @page_elements, json_each(element) field
WHERE json_type(element) = 'OBJECT'
GROUP BY ALL
