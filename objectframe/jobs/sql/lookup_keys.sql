SELECT Id, CreatedDate
FROM accounts
WHERE Id IN (SELECT key_value FROM key_lists WHERE list_name = 'account_ids')
