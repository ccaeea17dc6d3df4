WITH RECURSIVE listed AS (
    SELECT Id FROM accounts
    WHERE Id IN (SELECT key_value FROM key_lists WHERE list_name = 'account_ids')
), below(Id, listed_id, distance) AS (
    SELECT Id, Id, 0 FROM listed
    UNION ALL
    SELECT accounts.Id, listed_id, distance + 1
    FROM below JOIN accounts ON ParentId = below.Id
    WHERE accounts.Id NOT IN (SELECT Id FROM listed)
)
SELECT Id, Name, ParentId, listed_id, distance FROM accounts JOIN below USING (Id)
