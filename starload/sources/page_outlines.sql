-- Every answer, with what its body holds if it is readable.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM api_pages
), answers AS (
    SELECT *,
           coalesce(json_type(document) = 'OBJECT', false) AS is_json,
           coalesce(status = 200 AND is_json, false) AS readable
    FROM documents
), parts AS (
    SELECT *,
           CASE WHEN readable THEN document ->> '$.response.total' END AS total_text,
           CASE WHEN readable AND json_type(document, '$.response.data') = 'ARRAY'
                THEN json_extract(document, '$.response.data[*]') ELSE [] END AS elements
    FROM answers
)
SELECT *,
       len(elements) AS page_records,
       CASE WHEN regexp_full_match(total_text, '-?[0-9]+') THEN total_text::BIGINT END AS total,
       coalesce(total_text <> '' AND total IS NULL, false) AS bad_total
FROM parts
