SELECT object_name,
    CASE
        WHEN QualifiedApiName LIKE '_%Id' THEN QualifiedApiName[:-3]
        WHEN ends_with(QualifiedApiName, '__c') THEN QualifiedApiName[:-2] || 'r'
        ELSE QualifiedApiName
    END AS path_name,
    QualifiedApiName, DataType[8:-2] AS parent_name
FROM field_definitions
QUALIFY ordinal = max(ordinal) OVER (PARTITION BY object_name, QualifiedApiName)
    AND DataType LIKE 'Lookup(_%)'
