SELECT Id, Subject, Status FROM activities WHERE Status = 'Deferred'
UNION ALL BY NAME
SELECT DueDate, Subject, Id FROM activities WHERE Priority = 'High'
UNION ALL BY NAME
SELECT Email, Id FROM leads WHERE Rating = 'Hot'
