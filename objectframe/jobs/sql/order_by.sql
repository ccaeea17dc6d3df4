SELECT row_number() OVER (ORDER BY Subject NULLS FIRST, CreatedDate NULLS FIRST, Id) AS row_no,
    Id, Subject, CreatedDate
FROM activities
ORDER BY row_no
