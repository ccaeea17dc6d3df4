SELECT DueDate, Id, Campaign.Name AS Campaign_Name, Campaign.Owner.Name AS Campaign_Owner_Name
FROM activities
