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
            (record ->> '$.Amount')::DOUBLE, NULL) AS Amount
    FROM objects
    WHERE json_type(record, '$.Id') = 'VARCHAR'
        AND json_type(record, '$.LastModifiedDate') = 'VARCHAR'
), kept AS (
    SELECT * FROM versions QUALIFY line_id = max(line_id) OVER (PARTITION BY Id, LastModifiedDate)
), starts AS (
    SELECT * FROM kept
    QUALIFY row(StageName, Amount, IsDeleted) IS DISTINCT FROM
        lag(row(StageName, Amount, IsDeleted)) OVER (PARTITION BY Id ORDER BY LastModifiedDate)
)
SELECT Id, LastModifiedDate AS valid_from,
    lead(LastModifiedDate) OVER (PARTITION BY Id ORDER BY LastModifiedDate) AS valid_to,
    StageName, Amount, IsDeleted
FROM starts
