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
        if(json_type(record, '$.CloseDate') = 'VARCHAR', record ->> '$.CloseDate', NULL)
            AS CloseDate,
        if(json_type(record, '$.Owner.Name') = 'VARCHAR', record ->> '$.Owner.Name', NULL) AS owner
    FROM objects
    WHERE json_type(record, '$.Id') = 'VARCHAR'
        AND json_type(record, '$.LastModifiedDate') = 'VARCHAR'
), old AS (
    SELECT * FROM versions WHERE run_date < DATE '2024-07-01'
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastModifiedDate DESC, line_id DESC) = 1
        AND NOT IsDeleted
), new AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastModifiedDate DESC, line_id DESC) = 1
        AND NOT IsDeleted
), compared AS (
    SELECT Id,
        CASE WHEN old.Id IS NULL THEN 'added' WHEN new.Id IS NULL THEN 'removed' ELSE 'changed' END
            AS change_kind,
        concat_ws(',',
            if(old.Amount IS DISTINCT FROM new.Amount, 'Amount', NULL),
            if(old.CloseDate IS DISTINCT FROM new.CloseDate, 'CloseDate', NULL),
            if(old.owner IS DISTINCT FROM new.owner, 'Owner.Name', NULL),
            if(old.StageName IS DISTINCT FROM new.StageName, 'StageName', NULL)) AS differing
    FROM old FULL JOIN new USING (Id)
)
SELECT Id, change_kind, if(change_kind = 'changed', differing, NULL) AS changed_fields
FROM compared
WHERE change_kind != 'changed' OR differing != ''
