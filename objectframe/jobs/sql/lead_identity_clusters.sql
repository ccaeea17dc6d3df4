WITH RECURSIVE keyed AS (
    SELECT Id, nullif(nullif(lower(trim(Email, ' ')), ''), 'none@unknown.invalid') AS address,
        regexp_replace(Phone, '[^0-9]', '', 'g') AS digits
    FROM leads
), anchored(member, anchor) AS (
    SELECT Id, min(Id) OVER (PARTITION BY address) FROM keyed WHERE address IS NOT NULL
    UNION
    SELECT Id, min(Id) OVER (PARTITION BY digits) FROM keyed WHERE length(digits) >= 8
), links(source, target) AS (
    SELECT member, anchor FROM anchored UNION SELECT anchor, member FROM anchored
), reached(origin, Id) AS (
    SELECT Id, Id FROM leads
    UNION
    SELECT origin, target FROM reached JOIN links ON source = Id WHERE origin < target
), clustered AS (
    SELECT Id, min(origin) AS cluster_id FROM reached GROUP BY Id
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clustered
