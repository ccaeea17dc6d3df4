WITH readable AS (
    SELECT * REPLACE (try_cast(body AS JSON) AS body)
    FROM response_pages
    WHERE json_type(try_cast(body AS JSON), '$.records') = 'ARRAY'
), counted AS (
    SELECT * FROM readable
    QUALIFY page_id = max(page_id) OVER (PARTITION BY request_id, page_no)
), records AS (
    SELECT * EXCLUDE (body), unnest(body -> '$.records[*]') AS record,
        generate_subscripts(body -> '$.records[*]', 1)::INTEGER AS record_no
    FROM counted
), deliveries AS (
    SELECT request_id, count(*) AS delivery_count FROM response_pages GROUP BY 1
), page_totals AS (
    SELECT request_id, list(page_no::BIGINT ORDER BY page_no) AS numbers,
        first((body ->> '$.totalSize')::BIGINT ORDER BY page_no) AS totalSize,
        last(body ->> '$.done' ORDER BY page_no) AS done
    FROM counted
    GROUP BY 1
), record_totals AS (
    SELECT request_id, count(*) AS found, count(DISTINCT record ->> '$.Id') AS ids
    FROM records
    GROUP BY 1
)
SELECT request_id, delivery_count, coalesce(len(numbers), 0) AS page_count,
    coalesce(found, 0) AS record_count, coalesce(ids, 0) AS id_count, totalSize,
    CASE
        WHEN page_count = 0 THEN 'unreadable'
        WHEN numbers != range(1, page_count + 1) OR done IS DISTINCT FROM 'true' THEN 'incomplete'
        WHEN totalSize IS NULL OR totalSize != record_count OR totalSize != id_count
            THEN 'miscounted'
        ELSE 'complete'
    END AS verdict
FROM deliveries
LEFT JOIN page_totals USING (request_id)
LEFT JOIN record_totals USING (request_id)
