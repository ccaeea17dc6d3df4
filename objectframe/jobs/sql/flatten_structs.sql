SELECT Id, Subject,
    attributes.type AS attributes_type,
    attributes.url AS attributes_url,
    Campaign.Name AS Campaign_Name,
    Campaign.ExtraAttributes AS Campaign_ExtraAttributes,
    Campaign.Tags AS Campaign_Tags,
    Campaign.attributes.type AS Campaign_attributes_type,
    Campaign.attributes.url AS Campaign_attributes_url,
    Campaign.Owner.Name AS Campaign_Owner_Name,
    Campaign.Owner.attributes.type AS Campaign_Owner_attributes_type,
    Campaign.Owner.attributes.url AS Campaign_Owner_attributes_url
FROM activities
