WITH keyed AS (
    SELECT *, nullif(nullif(lower(trim(Email, ' ')), ''), 'none@unknown.invalid') AS email_key
    FROM leads
)
SELECT Id, email_key,
    first_value(Id) OVER (PARTITION BY email_key ORDER BY CreatedDate NULLS LAST, Id)
        AS survivor_id,
    count(*) OVER (PARTITION BY email_key) AS group_size
FROM keyed
WHERE email_key IS NOT NULL
QUALIFY group_size > 1
