SELECT Id, AccountId, Subject, DueDate
FROM activities
WHERE Status = 'Open' AND DueDate IS NOT NULL
ORDER BY DueDate, Id
LIMIT 200
