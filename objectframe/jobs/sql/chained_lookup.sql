WITH won AS (
    SELECT ConvertedAccountId FROM leads
    WHERE lower(Email) IN (SELECT lower(key_value) FROM key_lists WHERE list_name = 'buyer_emails')
)
SELECT Id, AccountId, Subject, CreatedDate
FROM activities
WHERE AccountId IN (SELECT Id FROM accounts WHERE Id IN (SELECT * FROM won))
