WITH numbered AS (
    SELECT *, Label || coalesce(nullif(
        row_number() OVER (PARTITION BY object_name, Label ORDER BY ordinal), 1)::VARCHAR, ''
    ) AS Label_index
    FROM field_definitions
), field_labels AS (
    SELECT object_name, QualifiedApiName, Label_index FROM numbered
    QUALIFY ordinal = max(ordinal) OVER (PARTITION BY object_name, QualifiedApiName)
)
SELECT object_name, lower(Label_index) AS folded_label, count(*) AS field_count,
    list(QualifiedApiName ORDER BY QualifiedApiName) AS api_names
FROM field_labels
WHERE Label_index IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 1
