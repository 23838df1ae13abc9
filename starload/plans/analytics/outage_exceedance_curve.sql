WITH known AS @known_unit_readings
SELECT DISTINCT outage, count(*) OVER (PARTITION BY outage) AS readings,
       count(*) OVER downwards AS at_or_above,
       count(*) OVER downwards / (SELECT count(*) FROM known) AS exceedance,
       sum(outage) OVER downwards / sum(outage) OVER () AS energy_share
FROM known WHERE outage > 0
WINDOW downwards AS (ORDER BY outage DESC)
QUALIFY row_number() OVER (PARTITION BY outage) = 1
