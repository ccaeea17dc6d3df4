SELECT activity.Id, Subject, account.Name AS Account_Name, account.Industry AS Account_Industry,
    owner.Name AS Account_Owner_Name, record_type.Name AS Account_RecordType_Name,
    parent.Name AS Account_Parent_Name, leads.Email AS Lead_Email
FROM activities activity
LEFT JOIN accounts account ON account.Id = activity.AccountId
LEFT JOIN crm_users owner ON owner.Id = account.OwnerId
LEFT JOIN record_types record_type ON record_type.Id = account.RecordTypeId
LEFT JOIN accounts parent ON parent.Id = account.ParentId
LEFT JOIN leads ON leads.Id = activity.LeadId
