SELECT 'exact_case' AS pattern_name, Id, Subject
FROM activities WHERE contains(Description, 'refund')
UNION ALL
SELECT 'any_case', Id, Subject FROM activities WHERE contains(lower(Description), 'refund')
UNION ALL
SELECT 'one_char', Id, Subject FROM activities WHERE regexp_matches(Description, '(?s)re.quote')
UNION ALL
SELECT 'escaped', Id, Subject FROM activities WHERE contains(Description, '10%')
