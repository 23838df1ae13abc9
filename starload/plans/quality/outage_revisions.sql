SELECT seq, period, facility_id, generator,
       row_number() OVER (PARTITION BY period, facility_id, generator ORDER BY seq) AS revision_no,
       previous_seq, old_outage, outage AS new_outage
FROM (
    SELECT *, lag(seq) OVER reading AS previous_seq, lag(outage) OVER reading AS old_outage
    FROM @unit_records
    WINDOW reading AS (PARTITION BY period, facility_id, generator ORDER BY seq)
)
WHERE previous_seq IS NOT NULL AND outage IS DISTINCT FROM old_outage
