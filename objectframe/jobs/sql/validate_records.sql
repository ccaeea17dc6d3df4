WITH parsed AS (
    SELECT line_id, try_cast(line AS JSON) AS record FROM record_lines
), typed AS (
    SELECT *,
        nullif(if(json_type(record, '$.Id') = 'VARCHAR', record ->> '$.Id', NULL), '') AS id,
        try_strptime(record ->> '$.LastModifiedDate', '%Y-%m-%dT%H:%M:%S.%g+0000') AS stamp,
        if(json_type(record, '$.Amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            (record ->> '$.Amount')::DOUBLE, NULL) AS amount,
        try_strptime(record ->> '$.CloseDate', '%Y-%m-%d')::DATE AS closes
    FROM parsed
), checked AS (
    -- A date is real and exactly in form if writing it out again gives the same text.
    SELECT *, CASE
        WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN id IS NULL THEN 'bad_id'
        WHEN stamp IS NULL OR year(stamp) < 1
            OR strftime(stamp, '%Y-%m-%dT%H:%M:%S.%g+0000') != (record ->> '$.LastModifiedDate')
            THEN 'bad_stamp'
        WHEN amount IS NULL AND (record ->> '$.Amount') IS NOT NULL THEN 'bad_amount'
        WHEN year(closes) < 1
            OR strftime(closes, '%Y-%m-%d') IS DISTINCT FROM (record ->> '$.CloseDate')
            THEN 'bad_date'
        ELSE 'ok'
    END AS verdict
    FROM typed
)
SELECT line_id, verdict, id AS Id, stamp AS LastModifiedDate, amount AS Amount, closes AS CloseDate
FROM checked WHERE verdict = 'ok'
UNION ALL
SELECT line_id, verdict, NULL, NULL, NULL, NULL FROM checked WHERE verdict != 'ok'
