WITH RECURSIVE objects AS (
    SELECT line_id, run_date, try_cast(line AS JSON) AS record
    FROM record_lines
    WHERE json_type(try_cast(line AS JSON)) = 'OBJECT'
), nodes(line_id, path, value) AS (
    SELECT line_id, NULL::VARCHAR, record FROM objects
    UNION ALL
    SELECT line_id, concat_ws('.', path, entry), entry_value
    FROM (
        SELECT *, unnest(json_keys(value)) AS entry, unnest(value -> '$.*') AS entry_value
        FROM nodes
        WHERE json_type(value) = 'OBJECT'
    )
    WHERE entry != 'attributes'
), cells AS (
    SELECT *,
        CASE json_type(value)
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
        END AS kind
    FROM nodes
)
SELECT line_id, path AS column_name, kind,
    if(kind IN ('string', 'boolean'), value ->> '$', NULL) AS text_value,
    CASE kind
        WHEN 'number' THEN (value ->> '$')::DOUBLE WHEN 'array' THEN json_array_length(value)
    END AS number_value
FROM cells
WHERE kind != 'object'
