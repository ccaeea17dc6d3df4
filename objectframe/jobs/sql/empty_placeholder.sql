SELECT extract_name, Id, Subject, CreatedDate
FROM (VALUES ('deferred', 'Deferred'), ('archived', 'Archived'), ('limit_0', NULL))
    AS extracts(extract_name, wanted)
LEFT JOIN activities ON Status = wanted
