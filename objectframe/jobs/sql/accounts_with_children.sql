WITH children AS (
    SELECT AccountId, count(*) AS total,
        list(Id ORDER BY CreatedDate DESC NULLS LAST, Id) AS ids
    FROM (SELECT DISTINCT Id, AccountId, CreatedDate FROM activities)
    GROUP BY AccountId
)
SELECT Id, Name, coalesce(total, 0) AS activity_count, coalesce(ids[1:5], []) AS newest_ids
FROM accounts LEFT JOIN children ON AccountId = Id
