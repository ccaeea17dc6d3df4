WITH listed AS (
    SELECT QualifiedApiName AS Api,
        first(Label ORDER BY Version DESC NULLS LAST, Label NULLS LAST) AS Label
    FROM entity_definitions
    GROUP BY 1
), fields AS (
    SELECT object_name AS Api, ordinal, Label, DataType FROM field_definitions
    QUALIFY ordinal = max(ordinal) OVER (PARTITION BY object_name, QualifiedApiName)
)
SELECT Api, listed.Label, listed.Api IS NOT NULL AS is_listed, count(ordinal) AS field_count,
    count(ordinal) FILTER (fields.Label IS NULL) AS unlabelled_fields,
    count(ordinal) FILTER (starts_with(DataType, 'Lookup(')) AS lookup_fields
FROM listed FULL JOIN fields USING (Api)
GROUP BY 1, 2, 3
