WITH pages AS (
    SELECT run_id, response_id, count(*) AS records, count(*) FILTER (lacking <> []) AS bad
    FROM @page_elements GROUP BY run_id, response_id HAVING bad > 0
), draws AS (
    SELECT *, unnest(range(greatest(1, floor(records * rate)::BIGINT))) AS drawn
    FROM (SELECT *, unnest([0.01, 0.1, 0.2, 0.5]::DOUBLE[]) AS rate FROM pages)
)
SELECT run_id, rate,
       count(*) FILTER (drawn = 0) AS bad_pages,
       sum(bad) FILTER (drawn = 0)::BIGINT AS bad_records,
       product(greatest(records - bad - drawn, 0) / (records - drawn)) AS escape_chance
FROM draws GROUP BY run_id, rate
