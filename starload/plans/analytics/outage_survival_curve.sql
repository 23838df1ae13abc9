WITH lengths AS (
    SELECT quarter(start_period) AS start_quarter, outage_days,
           count(*) FILTER (recovered) AS recovered, count(*) FILTER (NOT recovered) AS censored
    FROM @unit_episodes WHERE onset_seen GROUP BY ALL
), exposed AS (
    SELECT *, sum(recovered + censored)
                  OVER (PARTITION BY start_quarter ORDER BY outage_days DESC)::BIGINT AS at_risk
    FROM lengths
)
SELECT start_quarter, outage_days, at_risk, recovered, censored,
       product(1 - recovered / at_risk)
           OVER (PARTITION BY start_quarter ORDER BY outage_days) AS survival
FROM exposed
