SELECT object_name, Label, list(ordinal ORDER BY ordinal) AS ordinals,
    list(QualifiedApiName ORDER BY ordinal) AS api_names
FROM field_definitions
WHERE Label IS NOT NULL
GROUP BY object_name, Label
