SELECT selected_id,
       row_number() OVER (PARTITION BY selected_id ORDER BY period DESC, facility_id) AS row_no,
       period, coalesce(nullif(plant_name, ''), 'N/A') AS plant_label,
       @outage_as_text AS outage_text
FROM (SELECT *, unnest([facility_id, NULL]) AS selected_id FROM @facility_outages)
QUALIFY row_no <= 100
