WITH highs AS (
    SELECT facility_id, generator,
           list(outage ORDER BY outage)[(9 * count(*) + 9) // 10] AS usual_high
    FROM @known_unit_readings WHERE outage > 0 GROUP BY ALL HAVING count(*) >= 20
)
SELECT period, facility_id, generator, outage, usual_high,
       CASE WHEN outage < 0 THEN 'negative' ELSE 'too_high' END AS reason
FROM @known_unit_readings LEFT JOIN highs USING (facility_id, generator)
WHERE outage < 0 OR outage > 2 * usual_high
