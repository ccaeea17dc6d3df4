SELECT activity.Id, Subject, DueDate, Campaign.Name AS Campaign_Name,
    account.Name AS Account_Name, account.Industry AS Account_Industry,
    account.BillingAddress.country AS Account_BillingAddress_country
FROM activities activity
LEFT JOIN accounts account ON account.Id = activity.AccountId
WHERE Status = 'Open'
    AND AccountId IN (SELECT key_value FROM key_lists WHERE list_name = 'account_ids')
