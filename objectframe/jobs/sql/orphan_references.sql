WITH dangling(table_name, field_name, missing_id, Id) AS (
    SELECT 'accounts', 'ParentId', ParentId, Id FROM accounts
    WHERE ParentId NOT IN (SELECT Id FROM accounts)
    UNION ALL
    SELECT 'accounts', 'OwnerId', OwnerId, Id FROM accounts
    WHERE OwnerId NOT IN (SELECT Id FROM crm_users)
    UNION ALL
    SELECT 'accounts', 'RecordTypeId', RecordTypeId, Id FROM accounts
    WHERE RecordTypeId NOT IN (SELECT Id FROM record_types)
    UNION ALL
    SELECT 'leads', 'OwnerId', OwnerId, Id FROM leads
    WHERE OwnerId NOT IN (SELECT Id FROM crm_users)
    UNION ALL
    SELECT 'leads', 'ConvertedAccountId', ConvertedAccountId, Id FROM leads
    WHERE ConvertedAccountId NOT IN (SELECT Id FROM accounts)
    UNION ALL
    SELECT 'activities', 'AccountId', AccountId, Id FROM activities
    WHERE AccountId NOT IN (SELECT Id FROM accounts)
    UNION ALL
    SELECT 'activities', 'LeadId', LeadId, Id FROM activities
    WHERE LeadId NOT IN (SELECT Id FROM leads)
    UNION ALL
    SELECT 'activities', 'OwnerId', OwnerId, Id FROM activities
    WHERE OwnerId NOT IN (SELECT Id FROM crm_users)
)
SELECT table_name, field_name, missing_id, count(DISTINCT Id) AS child_count
FROM dangling
WHERE missing_id IS NOT NULL
GROUP BY ALL
