WITH readable AS (
    SELECT * REPLACE (try_cast(body AS JSON) AS body)
    FROM response_pages
    WHERE object_name = 'Contact'
        AND json_type(try_cast(body AS JSON), '$.records') = 'ARRAY'
), records AS (
    SELECT request_id, unnest(body -> '$.records[*]') AS record FROM readable
)
SELECT DISTINCT request_id,
    record ->> '$.Id' AS Id,
    record ->> '$.LastName' AS LastName,
    record ->> '$.Email' AS Email,
    record ->> '$.Account.Name' AS Account_Name,
    record ->> '$.Account.Owner.Name' AS Account_Owner_Name
FROM records
