WITH objects AS (
    SELECT line_id, run_date, try_cast(line AS JSON) AS record
    FROM record_lines
    WHERE json_type(try_cast(line AS JSON)) = 'OBJECT'
)
SELECT
    if(json_type(record, '$.Id') = 'VARCHAR', record ->> '$.Id', NULL) AS Id,
    if(json_type(record, '$.Name') = 'VARCHAR', record ->> '$.Name', NULL) AS Name,
    if(json_type(record, '$.AccountId') = 'VARCHAR', record ->> '$.AccountId', NULL) AS AccountId,
    if(json_type(record, '$.StageName') = 'VARCHAR', record ->> '$.StageName', NULL) AS StageName,
    if(json_type(record, '$.Amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        (record ->> '$.Amount')::DOUBLE, NULL) AS Amount,
    if(json_type(record, '$.CloseDate') = 'VARCHAR', record ->> '$.CloseDate', NULL) AS CloseDate,
    if(json_type(record, '$.IsDeleted') = 'BOOLEAN', (record ->> '$.IsDeleted')::BOOLEAN, NULL)
        AS IsDeleted,
    if(json_type(record, '$.LastModifiedDate') = 'VARCHAR', record ->> '$.LastModifiedDate', NULL)
        AS LastModifiedDate,
    if(json_type(record, '$.Tags') = 'ARRAY'
            AND list_has_all(['VARCHAR', 'NULL'], json_type(record, '$.Tags[*]')),
        record ->> '$.Tags[*]', NULL) AS Tags,
    if(json_type(record, '$.Owner.Name') = 'VARCHAR', record ->> '$.Owner.Name', NULL)
        AS Owner_Name,
    if(json_type(record, '$.Owner.Manager.Name') = 'VARCHAR',
        record ->> '$.Owner.Manager.Name', NULL) AS Owner_Manager_Name
FROM objects
