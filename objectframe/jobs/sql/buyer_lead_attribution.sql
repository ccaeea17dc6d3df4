SELECT entry_id, key_value, listed_at,
    Id AS Lead_Id, LeadSource AS Lead_LeadSource, CreatedDate AS Lead_CreatedDate
FROM key_lists
LEFT JOIN leads ON lower(Email) = lower(key_value) AND CreatedDate <= listed_at
WHERE list_name = 'buyer_emails'
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY CreatedDate DESC, Id DESC) = 1
