-- Each valid request with every row of its whole result, numbered from 1.
WITH results AS (
    SELECT *, row_number() OVER (
        PARTITION BY dataset, day, plant ORDER BY period DESC, facility_id, generator
    ) AS place
    FROM (
        SELECT DISTINCT *,
               unnest([period, period, NULL, NULL]) AS day,
               unnest([facility_id, NULL, facility_id, NULL]) AS plant
        FROM @served_rows
    )
)
SELECT request_id, row_limit, row_offset, results.*
FROM @judged_requests requests JOIN results
  ON requests.dataset = results.dataset
 AND requests.day IS NOT DISTINCT FROM results.day
 AND requests.plant IS NOT DISTINCT FROM results.plant
WHERE verdict = 'ok'
