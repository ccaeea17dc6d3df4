WITH RECURSIVE readable AS (
    SELECT * REPLACE (try_cast(body AS JSON) AS body)
    FROM response_pages
    WHERE json_type(try_cast(body AS JSON), '$.records') = 'ARRAY'
), counted AS (
    SELECT * FROM readable
    QUALIFY page_id = max(page_id) OVER (PARTITION BY object_name, request_id, page_no)
), records AS (
    SELECT * EXCLUDE (body), unnest(body -> '$.records[*]') AS record,
        generate_subscripts(body -> '$.records[*]', 1)::INTEGER AS record_no
    FROM counted
), nodes(object_name, path, value) AS (
    SELECT object_name, NULL::VARCHAR, record FROM records
    UNION ALL
    SELECT object_name, concat_ws('.', path, entry), entry_value
    FROM (
        SELECT *, unnest(json_keys(value)) AS entry, unnest(value -> '$.*') AS entry_value
        FROM nodes
        WHERE json_type(value) = 'OBJECT'
    )
    WHERE entry != 'attributes'
), sizes AS (
    SELECT object_name, count(*) AS row_count FROM records GROUP BY 1
)
SELECT object_name, path AS column_name, row_count,
    count(*) FILTER (json_type(value) NOT IN ('NULL', 'OBJECT')) AS filled_count
FROM nodes JOIN sizes USING (object_name)
WHERE path IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) FILTER (json_type(value) = 'OBJECT') = 0 OR filled_count > 0
