WITH parents AS (
    SELECT DISTINCT ON (QualifiedApiName) QualifiedApiName AS object_name, Label AS parent_label
    FROM entity_definitions
    ORDER BY Version DESC NULLS LAST, Label NULLS LAST
)
SELECT Id, Label, QualifiedApiName, DataType, object_name AS EntityDefinition_QualifiedApiName,
    parent_label AS EntityDefinition_Label
FROM field_definitions LEFT JOIN parents USING (object_name)
