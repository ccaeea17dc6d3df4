SELECT 'all' AS extract_name, count(*) AS totalSize FROM activities
UNION ALL
SELECT 'open', count(*) FROM activities WHERE Status = 'Open'
UNION ALL
SELECT 'open_limit_200', count(*) FROM (SELECT 1 FROM activities WHERE Status = 'Open' LIMIT 200)
UNION ALL
SELECT 'open_limit_0', count(*) FROM (SELECT 1 FROM activities WHERE Status = 'Open' LIMIT 0)
