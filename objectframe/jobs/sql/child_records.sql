WITH readable AS (
    SELECT * REPLACE (try_cast(body AS JSON) AS body)
    FROM response_pages
    WHERE object_name = 'Case'
        AND json_type(try_cast(body AS JSON), '$.records') = 'ARRAY'
), counted AS (
    SELECT * FROM readable
    QUALIFY page_id = max(page_id) OVER (PARTITION BY request_id, page_no)
), records AS (
    SELECT * EXCLUDE (body), unnest(body -> '$.records[*]') AS record,
        generate_subscripts(body -> '$.records[*]', 1)::INTEGER AS record_no
    FROM counted
), children AS (
    SELECT *, unnest(record -> '$.Comments.records[*]') AS child,
        generate_subscripts(record -> '$.Comments.records[*]', 1)::INTEGER AS comment_no
    FROM records
)
SELECT request_id, page_no, record_no, comment_no,
    child ->> '$.Id' AS Id,
    child ->> '$.Body' AS Body,
    child ->> '$.CreatedDate' AS CreatedDate,
    record ->> '$.Id' AS Case_Id
FROM children
