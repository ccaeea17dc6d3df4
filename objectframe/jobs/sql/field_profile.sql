WITH profiled AS (
    SELECT unnest(range(12)) AS place, unnest([
        'Id', 'AccountId', 'LeadId', 'OwnerId', 'Subject', 'Channel', 'Status', 'Priority',
        'Description', 'Campaign.Name', 'Campaign.ExtraAttributes', 'Campaign.Owner.Name'
    ]) AS column_name
), cells AS (
    SELECT unnest(range(12)) AS place, unnest([
        Id, AccountId, LeadId, OwnerId, Subject, Channel, Status, Priority, Description,
        Campaign.Name, Campaign.ExtraAttributes, Campaign.Owner.Name
    ]) AS value
    FROM activities
), counts AS (
    SELECT place, value, count(*) AS n FROM cells GROUP BY 1, 2
)
SELECT column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (value IS NOT NULL), 0)::BIGINT AS filled_count,
    count(value) AS distinct_count, max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM profiled LEFT JOIN counts USING (place)
GROUP BY column_name
