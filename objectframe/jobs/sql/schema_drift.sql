WITH objects AS (
    SELECT line_id, run_date, try_cast(line AS JSON) AS record
    FROM record_lines
    WHERE json_type(try_cast(line AS JSON)) = 'OBJECT'
), entries AS (
    SELECT run_date, unnest(json_keys(record)) AS field_name,
        unnest(json_type(record, '$.*')) AS json_type
    FROM objects
), kinds AS (
    SELECT DISTINCT run_date, field_name,
        CASE json_type
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
        END AS kind
    FROM entries
), fields AS (
    SELECT run_date, field_name, coalesce(string_agg(kind, ',' ORDER BY kind), '') AS kinds
    FROM kinds
    GROUP BY 1, 2
), runs AS (
    SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS next_run
    FROM (SELECT DISTINCT run_date FROM objects)
), earlier AS (
    SELECT next_run AS run_date, field_name, kinds FROM fields JOIN runs USING (run_date)
)
SELECT run_date, field_name, earlier.kinds AS kinds_before, fields.kinds AS kinds_after
FROM earlier FULL JOIN fields USING (run_date, field_name)
WHERE earlier.kinds IS DISTINCT FROM fields.kinds AND run_date IN (SELECT next_run FROM runs)
