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
), readable AS (
    SELECT * REPLACE (try_cast(body AS JSON) AS body)
    FROM response_pages
    WHERE object_name = 'Contact'
        AND json_type(try_cast(body AS JSON), '$.records') = 'ARRAY'
), counted AS (
    SELECT * FROM readable
    QUALIFY page_id = max(page_id) OVER (PARTITION BY request_id, page_no)
), records AS (
    SELECT * EXCLUDE (body), unnest(body -> '$.records[*]') AS record,
        generate_subscripts(body -> '$.records[*]', 1)::INTEGER AS record_no
    FROM counted
), contacts AS (
    SELECT last(record ->> '$.Account.Id' ORDER BY fetched_at, page_id, record_no) AS AccountId
    FROM records
    WHERE (record ->> '$.Id') IS NOT NULL AND json_exists(record, '$.Account')
    GROUP BY record ->> '$.Id'
), live AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastModifiedDate DESC, line_id DESC) = 1
        AND NOT IsDeleted
)
SELECT Id, Name,
    (SELECT count(DISTINCT Id) FROM activities WHERE AccountId = account.Id) AS activity_count,
    (SELECT count(*) FROM leads WHERE ConvertedAccountId = account.Id) AS lead_count,
    (SELECT count(*) FROM contacts WHERE AccountId = account.Id) AS contact_count,
    (SELECT count(*) FROM live WHERE AccountId = account.Id) AS opportunity_count,
    (SELECT coalesce(sum(Amount), 0) FROM live WHERE AccountId = account.Id AND StageName = 'Won')
        AS won_amount
FROM accounts account
