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
), pulls AS (
    SELECT run_date AS pulled, row_number() OVER (ORDER BY run_date) AS pull
    FROM (SELECT DISTINCT run_date FROM record_lines)
), states AS (
    SELECT * FROM pulls JOIN versions ON run_date <= pulled
    QUALIFY NOT IsDeleted AND 1 = row_number() OVER (
        PARTITION BY pull, Id ORDER BY LastModifiedDate DESC, line_id DESC
    )
)
SELECT now.pulled AS run_date, now.StageName, count(*) AS opportunity_count,
    count(*) FILTER (was.Id IS NULL OR was.StageName IS DISTINCT FROM now.StageName)
        AS entered_count,
    sum(now.Amount) AS total_amount
FROM states now LEFT JOIN states was ON was.Id = now.Id AND was.pull = now.pull - 1
GROUP BY 1, 2
