WITH readable AS (
    SELECT * REPLACE (try_cast(body AS JSON) AS body)
    FROM response_pages
    WHERE json_type(try_cast(body AS JSON), '$.records') = 'ARRAY'
), arrived AS (
    SELECT request_id, page_no, min(fetched_at) AS fetched_at,
        bool_or((body ->> '$.done') = 'true') AS done
    FROM readable
    WHERE page_no >= 1
    GROUP BY 1, 2
), ends AS (
    SELECT request_id, min(page_no) AS page_count FROM arrived WHERE done GROUP BY 1
)
SELECT request_id, page_count, max(fetched_at) AS completed_at
FROM arrived JOIN ends USING (request_id)
WHERE page_no <= page_count
GROUP BY 1, 2
HAVING count(*) = page_count
