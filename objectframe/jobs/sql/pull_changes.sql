WITH parsed AS (
    SELECT run_date, try_cast(line AS JSON) AS record,
        json_type(record, '$.Id') = 'VARCHAR'
            AND json_type(record, '$.LastModifiedDate') = 'VARCHAR' AS is_version
    FROM record_lines
), pulled AS (
    SELECT run_date, record ->> '$.Id' AS Id, max(record ->> '$.LastModifiedDate') AS newest
    FROM parsed
    WHERE is_version
    GROUP BY 1, 2
), compared AS (
    SELECT *, (
        SELECT max(newest) FROM pulled earlier
        WHERE earlier.Id = pulled.Id AND earlier.run_date < pulled.run_date
    ) AS known
    FROM pulled
), runs AS (
    SELECT run_date, count(*) AS line_count,
        count(*) FILTER (is_version IS NOT TRUE) AS skipped_lines
    FROM parsed
    GROUP BY 1
)
SELECT run_date, line_count, skipped_lines,
    count(Id) FILTER (known IS NULL) AS new_records,
    count(Id) FILTER (newest > known) AS updated_records,
    count(Id) FILTER (newest = known) AS repeated_records,
    count(Id) FILTER (newest < known) AS stale_records
FROM runs LEFT JOIN compared USING (run_date)
GROUP BY 1, 2, 3
