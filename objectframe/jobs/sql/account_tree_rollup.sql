WITH RECURSIVE members(head, member) AS (
    SELECT Id, Id FROM accounts
    UNION
    SELECT head, Id FROM members JOIN accounts ON ParentId = member
)
SELECT head AS Id, count(DISTINCT member) AS account_count,
    count(DISTINCT activities.Id) AS activity_count, max(CreatedDate) AS last_activity_at
FROM members LEFT JOIN activities ON AccountId = member
GROUP BY head
