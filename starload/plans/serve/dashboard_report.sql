SELECT dataset, period,
       row_number() OVER (PARTITION BY dataset, period ORDER BY facility_id, generator) AS row_no,
       CASE WHEN facility_id IS NOT NULL THEN coalesce(nullif(plant_name, ''), 'N/A')
       END AS plant_label,
       CASE generator WHEN '' THEN 'N/A' ELSE generator END AS generator_label,
       @outage_as_text AS outage_text
FROM @served_rows WHERE dataset <> 'dim_facilities' QUALIFY row_no <= 100
