WITH losses AS (
    SELECT date_trunc('month', period)::DATE AS month_start, facility_id,
           round(24 * sum(outage), 3) AS lost_mwh
    FROM @known_plant_readings WHERE outage > 0 GROUP BY ALL
)
SELECT month_start,
       row_number() OVER (PARTITION BY month_start ORDER BY lost_mwh DESC, facility_id) AS rank_no,
       facility_id, plant_name, lost_mwh,
       lost_mwh / nullif(sum(lost_mwh) OVER (PARTITION BY month_start), 0) AS fleet_share
FROM losses LEFT JOIN dim_facilities USING (facility_id)
QUALIFY rank_no <= 10
