SELECT Id, Email, Company, LeadSource, CreatedDate
FROM leads
WHERE lower(Email) IN (SELECT lower(key_value) FROM key_lists WHERE list_name = 'buyer_emails')
