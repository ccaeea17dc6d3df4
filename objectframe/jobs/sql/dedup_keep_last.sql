SELECT entry_id, list_name, key_value, listed_at
FROM key_lists
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY list_name, key_value)
