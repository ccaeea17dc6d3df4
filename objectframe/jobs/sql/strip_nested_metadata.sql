SELECT Id, Campaign.Name AS Campaign_Name, Campaign.Tags AS Campaign_Tags,
    Campaign.Owner.Name AS Campaign_Owner_Name
FROM activities
