SELECT query_name, activities.* EXCLUDE (attributes, Campaign), Campaign.Name AS Campaign_Name,
    Campaign.ExtraAttributes AS Campaign_ExtraAttributes, Campaign.Tags AS Campaign_Tags,
    Campaign.Owner.Name AS Campaign_Owner_Name
FROM activities, (VALUES ('overdue'), ('recent'), ('later'), ('last_month')) names(query_name)
WHERE CASE query_name
    WHEN 'overdue' THEN DueDate < '2024-10-15' AND Status = 'Open'
    WHEN 'recent' THEN CreatedDate::DATE BETWEEN '2024-09-15' AND '2024-10-15'
    WHEN 'later' THEN DueDate > '2024-10-22' AND CreatedDate::DATE <= '2024-10-14'
    ELSE CreatedDate::DATE BETWEEN '2024-09-01' AND '2024-09-30'
END
