SELECT Id, AccountId, Subject, CreatedDate
FROM activities
WHERE Status = 'Open' AND Priority = 'High'
