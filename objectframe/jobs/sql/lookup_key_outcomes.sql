WITH keys AS (
    SELECT lower(key_value) AS key_value, count(*) AS entry_count
    FROM key_lists
    WHERE list_name = 'buyer_emails' AND key_value IS NOT NULL
    GROUP BY 1
), addresses AS (
    SELECT lower(Email) AS email, count(*) AS lead_count FROM leads GROUP BY 1
)
SELECT key_value, entry_count, coalesce(addresses.lead_count, 0) AS lead_count,
    CASE coalesce(addresses.lead_count, 0)
        WHEN 0 THEN 'missing' WHEN 1 THEN 'single' ELSE 'ambiguous'
    END AS outcome
FROM keys LEFT JOIN addresses ON email = key_value
