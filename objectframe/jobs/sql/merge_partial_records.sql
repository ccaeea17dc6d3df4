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
SELECT record ->> '$.Id' AS Id,
    last(record ->> '$.LastName' ORDER BY fetched_at, page_id, record_no)
        FILTER (json_exists(record, '$.LastName')) AS LastName,
    last(record ->> '$.Email' ORDER BY fetched_at, page_id, record_no)
        FILTER (json_exists(record, '$.Email')) AS Email,
    last(record ->> '$.Phone' ORDER BY fetched_at, page_id, record_no)
        FILTER (json_exists(record, '$.Phone')) AS Phone,
    last(record ->> '$.Title' ORDER BY fetched_at, page_id, record_no)
        FILTER (json_exists(record, '$.Title')) AS Title,
    count(*) AS record_count, max(fetched_at) AS last_fetched_at
FROM records
WHERE (record ->> '$.Id') IS NOT NULL
GROUP BY 1
