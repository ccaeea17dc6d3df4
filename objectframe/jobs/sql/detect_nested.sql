WITH objects AS (
    SELECT line_id, run_date, try_cast(line AS JSON) AS record
    FROM record_lines
    WHERE json_type(try_cast(line AS JSON)) = 'OBJECT'
), entries AS (
    SELECT run_date, unnest(json_keys(record)) AS field_name,
        unnest(json_type(record, '$.*')) AS json_type
    FROM objects
)
SELECT 'activities' AS source_name, column_name, column_type LIKE 'STRUCT(%)' AS is_nested
FROM (DESCRIBE activities)
UNION ALL
SELECT 'record_lines', field_name, bool_or(json_type = 'OBJECT') FROM entries GROUP BY field_name
