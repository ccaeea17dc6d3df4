WITH objects AS (
    SELECT line_id, run_date, try_cast(line AS JSON) AS record
    FROM record_lines
    WHERE json_type(try_cast(line AS JSON)) = 'OBJECT'
), versions AS (
    SELECT line_id, run_date, record ->> '$.Id' AS Id,
        record ->> '$.LastModifiedDate' AS LastModifiedDate,
        coalesce((record -> '$.IsDeleted')::VARCHAR = 'true', false) AS IsDeleted,
        if(json_type(record, '$.StageName') = 'VARCHAR', record ->> '$.StageName', NULL)
            AS StageName,
        if(json_type(record, '$.Amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            (record ->> '$.Amount')::DOUBLE, NULL) AS Amount,
        if(json_type(record, '$.AccountId') = 'VARCHAR', record ->> '$.AccountId', NULL)
            AS AccountId
    FROM objects
    WHERE json_type(record, '$.Id') = 'VARCHAR'
        AND json_type(record, '$.LastModifiedDate') = 'VARCHAR'
)
SELECT Id, AccountId, StageName, Amount, LastModifiedDate, IsDeleted, line_id
FROM versions
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastModifiedDate DESC, line_id DESC) = 1
