WITH RECURSIVE below(Id, root_id, root_name, depth) AS (
    SELECT Id, Id, Name, 0 FROM accounts
    WHERE ParentId IS NULL OR ParentId NOT IN (SELECT Id FROM accounts)
    UNION ALL
    SELECT accounts.Id, root_id, root_name, depth + 1
    FROM below JOIN accounts ON ParentId = below.Id
)
SELECT Id, root_id, root_name, depth FROM accounts LEFT JOIN below USING (Id)
