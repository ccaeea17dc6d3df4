WITH RECURSIVE readable AS (
    SELECT * REPLACE (try_cast(body AS JSON) AS body)
    FROM response_pages
    WHERE json_type(try_cast(body AS JSON), '$.records') = 'ARRAY'
), counted AS (
    SELECT * FROM readable
    QUALIFY page_id = max(page_id) OVER (PARTITION BY request_id, page_no)
), records AS (
    SELECT * EXCLUDE (body), unnest(body -> '$.records[*]') AS record,
        generate_subscripts(body -> '$.records[*]', 1)::INTEGER AS record_no
    FROM counted
), nodes(request_id, page_no, record_no, path, value) AS (
    SELECT request_id, page_no, record_no, NULL::VARCHAR, record FROM records
    UNION ALL
    SELECT request_id, page_no, record_no, concat_ws('.', path, entry), entry_value
    FROM (
        SELECT *, unnest(json_keys(value)) AS entry, unnest(value -> '$.*') AS entry_value
        FROM nodes
        WHERE json_type(value) = 'OBJECT'
    )
    WHERE path IS NULL OR entry NOT ILIKE '%attributes%'
), cells AS (
    SELECT *,
        CASE json_type(value)
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
        END AS kind
    FROM nodes
)
SELECT request_id, page_no, record_no, path AS column_name, kind,
    if(kind IN ('string', 'boolean'), value ->> '$', NULL) AS text_value,
    CASE kind
        WHEN 'number' THEN (value ->> '$')::DOUBLE WHEN 'array' THEN json_array_length(value)
    END AS number_value
FROM cells
WHERE kind != 'object'
