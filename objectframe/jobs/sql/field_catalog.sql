WITH numbered AS (
    SELECT *, Label || coalesce(nullif(
        row_number() OVER (PARTITION BY object_name, Label ORDER BY ordinal), 1)::VARCHAR, ''
    ) AS Label_index
    FROM field_definitions
)
SELECT object_name, ordinal, Id, Label, Label_index, QualifiedApiName, DataType FROM numbered
