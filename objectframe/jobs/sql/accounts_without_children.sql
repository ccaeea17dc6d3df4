SELECT Id, Name, OwnerId
FROM accounts
WHERE NOT EXISTS (
    SELECT 1 FROM activities
    WHERE AccountId = accounts.Id AND Status = 'Completed'
        AND activities.CreatedDate >= TIMESTAMP '2024-07-01 00:00:00'
)
