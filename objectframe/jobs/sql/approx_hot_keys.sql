SELECT AccountId, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM activities
WHERE AccountId IS NOT NULL
GROUP BY AccountId
QUALIFY row_estimate * 100 >= total_rows
