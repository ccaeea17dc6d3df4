SELECT Id, AccountId, Subject,
    Subject || coalesce(nullif(row_number() OVER repeats, 1)::VARCHAR, '') AS Subject_index
FROM (SELECT DISTINCT Id, AccountId, Subject, CreatedDate FROM activities)
WINDOW repeats AS (PARTITION BY AccountId, Subject ORDER BY CreatedDate NULLS FIRST, Id)
