SELECT Id, AccountId, Subject, CreatedDate
FROM activities
WHERE AccountId IN (
    SELECT Id FROM accounts
    WHERE Industry = 'Retail' AND OwnerId IN (SELECT Id FROM crm_users WHERE IsActive)
)
