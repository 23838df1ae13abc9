WITH text_columns AS (
    SELECT table_name AS feed, column_name FROM information_schema.columns
    WHERE table_name LIKE '%_feed' AND data_type = 'VARCHAR'
), sizes AS (
    SELECT feed, count(DISTINCT seq) AS size FROM @raw_feed_rows GROUP BY feed
), cells AS (
    SELECT *, count(*) OVER (PARTITION BY feed, column_name, value) AS frequency FROM @feed_cells
)
SELECT feed, column_name, coalesce(size, 0) AS records, records - count(value) AS null_values,
       count(*) FILTER (trim(value, ' ') = '') AS blank_values,
       count(DISTINCT value) AS distinct_values, max(length(value)) AS max_length,
       first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
FROM text_columns LEFT JOIN sizes USING (feed) LEFT JOIN cells USING (feed, column_name)
GROUP BY feed, column_name, size
