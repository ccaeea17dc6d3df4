SELECT *, (row_number() OVER (ORDER BY entry_id) - 1) // 300 + 1 AS batch_no
FROM (
    SELECT lower(key_value) AS key_value, max(entry_id) AS entry_id
    FROM key_lists
    WHERE list_name = 'buyer_emails' AND key_value IS NOT NULL
    GROUP BY 1
)
