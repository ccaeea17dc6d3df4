WITH keys AS (
    SELECT lower(key_value) AS key_value, count(*) AS entry_count
    FROM key_lists
    WHERE list_name = 'buyer_emails' AND key_value IS NOT NULL
    GROUP BY 1
), addresses AS (
    SELECT lower(Email) AS email, count(*) AS lead_count FROM leads GROUP BY 1
), missing AS (
    SELECT key_value FROM keys ANTI JOIN addresses ON email = key_value
), similar_pairs AS MATERIALIZED (
    -- This distance counts bytes, of which one code point has up to four.
    SELECT *, greatest(length(key_value), length(email)) AS longest
    FROM missing JOIN addresses
        ON abs(length(key_value) - length(email)) <= 1 AND levenshtein(key_value, email) <= 4
)
SELECT key_value, email, lead_count
FROM similar_pairs
WHERE list_bool_or([
    left(key_value, n) = left(email, n)
        AND right(key_value, longest - n - 1) = right(email, longest - n - 1)
    FOR n IN range(longest)
])
