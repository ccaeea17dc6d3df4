WITH facts AS (
    SELECT DISTINCT activity.Id, AccountId, DurationSeconds, Industry,
        date_trunc('month', activity.CreatedDate)::DATE AS created_month
    FROM activities activity LEFT JOIN accounts ON accounts.Id = AccountId
)
SELECT CASE grouping(Industry, created_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'industry' ELSE 'total'
    END AS level_name,
    Industry, created_month, count(*) AS activity_count,
    count(DISTINCT AccountId) AS account_count, sum(DurationSeconds)::BIGINT AS total_seconds
FROM facts
GROUP BY ROLLUP (Industry, created_month)
