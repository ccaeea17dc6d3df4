WITH summaries(object_name, row_count, id_count, filled) AS (
    SELECT 'Account', count(*), count(DISTINCT Id), [UNPACK(count(COLUMNS(*)))]
    FROM (SELECT * EXCLUDE (attributes, BillingAddress), BillingAddress.city,
            BillingAddress.postalCode, BillingAddress.country, BillingAddress.geo.latitude,
            BillingAddress.geo.longitude FROM accounts)
    UNION ALL
    SELECT 'Lead', count(*), count(DISTINCT Id), [UNPACK(count(COLUMNS(*)))]
    FROM (SELECT * EXCLUDE (attributes) FROM leads)
    UNION ALL
    SELECT 'Activity', count(*), count(DISTINCT Id), [UNPACK(count(COLUMNS(*)))]
    FROM (SELECT * EXCLUDE (attributes, Campaign), Campaign.Name, Campaign.ExtraAttributes,
            Campaign.Tags, Campaign.Owner.Name AS campaign_owner FROM activities)
    UNION ALL
    SELECT 'User', count(*), count(DISTINCT Id), [UNPACK(count(COLUMNS(*)))]
    FROM (SELECT * EXCLUDE (attributes) FROM crm_users)
    UNION ALL
    SELECT 'RecordType', count(*), count(DISTINCT Id), [UNPACK(count(COLUMNS(*)))]
    FROM (SELECT * EXCLUDE (attributes) FROM record_types)
)
SELECT object_name, row_count, id_count, len(filled)::INTEGER AS column_count,
    (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells
FROM summaries
WHERE object_name IN (SELECT QualifiedApiName FROM entity_definitions)
