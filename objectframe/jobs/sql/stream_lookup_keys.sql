SELECT Id, Email, count(*) AS entry_count, max(entry_id) AS last_entry_id,
    min(listed_at) AS first_listed_at
FROM leads JOIN key_lists ON lower(Email) = lower(key_value)
WHERE list_name = 'buyer_emails'
GROUP BY Id, Email
