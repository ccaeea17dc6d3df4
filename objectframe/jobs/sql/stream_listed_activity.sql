SELECT AccountId, CreatedDate::DATE AS created_day, count(*) AS activity_count,
    coalesce(sum(DurationSeconds), 0)::BIGINT AS total_seconds
FROM (SELECT DISTINCT Id, AccountId, CreatedDate, DurationSeconds FROM activities)
WHERE CreatedDate IS NOT NULL
    AND AccountId IN (SELECT key_value FROM key_lists WHERE list_name = 'account_ids')
GROUP BY 1, 2
