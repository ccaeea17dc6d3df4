WITH objects AS (
    SELECT line_id, run_date, try_cast(line AS JSON) AS record
    FROM record_lines
    WHERE json_type(try_cast(line AS JSON)) = 'OBJECT'
), entries AS (
    SELECT run_date, unnest(json_keys(record)) AS field_name,
        unnest(json_type(record, '$.*')) AS json_type
    FROM objects
), declared AS (
    SELECT QualifiedApiName AS field_name, last(DataType ORDER BY ordinal) AS DataType
    FROM field_definitions
    WHERE object_name = 'Opportunity'
    GROUP BY 1
)
SELECT field_name, declared.field_name IS NOT NULL AS in_catalog, DataType,
    count(*) FILTER (json_type != 'NULL') AS filled_count,
    count(*) FILTER (json_type != 'NULL' AND CASE
        WHEN regexp_matches(DataType, '^(Number|Currency)')
            THEN json_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN regexp_matches(DataType, '^Checkbox') THEN json_type != 'BOOLEAN'
        WHEN regexp_matches(DataType, '^(Text|Long Text|Date|Picklist)') THEN json_type != 'VARCHAR'
    END) AS mismatch_count
FROM entries FULL JOIN declared USING (field_name)
WHERE field_name != 'attributes'
GROUP BY 1, 2, 3
