SELECT Id, LeadSource, Company
FROM leads
WHERE LeadSource IN ('Web', 'Referral', 'Owner''s Network', 'Radio')
