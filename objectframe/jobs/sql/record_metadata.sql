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
)
SELECT request_id, page_no, record_no,
    record ->> '$.Id' AS Id,
    record ->> '$.Subject' AS Subject,
    record ->> '$.Status' AS Status,
    record ->> '$.CreatedDate' AS CreatedDate,
    record ->> '$.attributes.type' AS attributes_type,
    record ->> '$.attributes.url' AS attributes_url,
    record ->> '$.Contact.LastName' AS Contact_LastName,
    record ->> '$.Contact.Email' AS Contact_Email
FROM records
