SELECT 'hot_leads' AS query_name, * EXCLUDE (attributes)
FROM leads
WHERE Rating = 'Hot' AND Email IS NOT NULL AND OwnerId IN (SELECT Id FROM crm_users WHERE IsActive)
UNION ALL BY NAME
SELECT 'retail_backlog' AS query_name, activity.Id, Subject, account.Name AS Account_Name,
    owner.Name AS Account_Owner_Name, Campaign.Name AS Campaign_Name
FROM activities activity
JOIN accounts account ON account.Id = activity.AccountId
LEFT JOIN crm_users owner ON owner.Id = account.OwnerId
WHERE account.Industry = 'Retail' AND Status IN ('Open', 'Waiting') AND DueDate < DATE '2024-07-01'
UNION ALL BY NAME
SELECT 'newly_won_accounts' AS query_name, account.Id, account.Name, parent.Name AS Parent_Name,
    record_type.Name AS RecordType_Name
FROM accounts account
LEFT JOIN accounts parent ON parent.Id = account.ParentId
LEFT JOIN record_types record_type ON record_type.Id = account.RecordTypeId
WHERE account.Id IN (SELECT ConvertedAccountId FROM leads WHERE CreatedDate >= '2024-07-01')
UNION ALL BY NAME
SELECT 'accounts_never_won' AS query_name, Id
FROM accounts ANTI JOIN leads ON accounts.Id = leads.ConvertedAccountId
UNION ALL BY NAME
SELECT 'other_known_industries' AS query_name, Id, Industry FROM accounts WHERE Industry != 'Retail'
UNION ALL BY NAME
SELECT 'queryable_custom_objects' AS query_name, QualifiedApiName, Label
FROM entity_definitions
WHERE ends_with(QualifiedApiName, '__c') AND IsQueryable
