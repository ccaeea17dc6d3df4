SELECT Id, AccountNumber, Name
FROM accounts
WHERE AccountNumber IN (
    SELECT try_cast(
        regexp_extract(key_value, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT
    )
    FROM key_lists
    WHERE list_name = 'account_numbers'
)
