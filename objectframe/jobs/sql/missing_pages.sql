WITH present AS (
    SELECT request_id, page_no,
        coalesce(bool_or((try_cast(body AS JSON) ->> '$.done') = 'true'), false) AS done
    FROM response_pages
    WHERE page_no >= 1 AND json_type(try_cast(body AS JSON), '$.records') = 'ARRAY'
    GROUP BY 1, 2
), highest AS (
    SELECT request_id, coalesce(max(page_no), 0) AS last_page,
        coalesce(arg_max(done, page_no), false) AS done
    FROM (SELECT DISTINCT request_id FROM response_pages) LEFT JOIN present USING (request_id)
    GROUP BY 1
), absent AS (
    SELECT *, page_no - row_number() OVER (PARTITION BY request_id ORDER BY page_no) AS gap
    FROM (SELECT request_id, unnest(range(1, last_page)) AS page_no FROM highest)
    ANTI JOIN present USING (request_id, page_no)
)
SELECT request_id, min(page_no) AS from_page, max(page_no) AS to_page
FROM absent
GROUP BY request_id, gap
UNION ALL
SELECT request_id, last_page + 1, NULL FROM highest WHERE NOT done
