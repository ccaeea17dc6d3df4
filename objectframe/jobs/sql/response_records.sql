WITH readable AS (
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
)
SELECT request_id, page_no, record_no,
    record ->> '$.Id' AS Id,
    record ->> '$.LastName' AS LastName,
    record ->> '$.Email' AS Email,
    record ->> '$.Phone' AS Phone,
    record ->> '$.Title' AS Title,
    record ->> '$.CreatedDate' AS CreatedDate,
    record ->> '$.Note' AS Note,
    record ->> '$.Account.Id' AS Account_Id,
    record ->> '$.Account.Name' AS Account_Name,
    record ->> '$.Account.ExtraAttributes' AS Account_ExtraAttributes,
    (record -> '$.Account.Tags')::VARCHAR[] AS Account_Tags,
    record ->> '$.Account.Owner.Name' AS Account_Owner_Name
FROM records
