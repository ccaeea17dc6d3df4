SELECT Id, Company, Rating, NumberOfEmployees
FROM leads
WHERE NOT IsConverted AND (Rating = 'Hot' OR NumberOfEmployees >= 500)
