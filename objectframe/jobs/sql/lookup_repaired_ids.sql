-- Matches loosely instead of repairing, which agrees wherever ids have valid check characters.
WITH missing AS (
    SELECT DISTINCT key_value, trim(key_value, E' \t\r\n''",;') AS bare
    FROM key_lists
    WHERE list_name = 'account_ids' AND key_value NOT IN (SELECT Id FROM accounts)
)
SELECT key_value, Id, Name
FROM missing JOIN accounts ON lower(bare) = lower(Id)
WHERE length(Id) = 18
UNION ALL
SELECT key_value, Id, Name
FROM missing JOIN accounts ON bare = Id[:-4]
WHERE length(Id) = 18
