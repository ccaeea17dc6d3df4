SELECT * EXCLUDE (attributes, Campaign),
    Campaign.Name AS Campaign_Name, Campaign.ExtraAttributes AS Campaign_ExtraAttributes,
    Campaign.Tags AS Campaign_Tags, Campaign.Owner.Name AS Campaign_Owner_Name
FROM activities
WHERE AccountId IN (SELECT key_value FROM key_lists WHERE list_name = 'account_ids')
