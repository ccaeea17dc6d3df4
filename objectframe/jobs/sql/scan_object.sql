SELECT * EXCLUDE (attributes, BillingAddress),
    BillingAddress.city AS BillingAddress_city,
    BillingAddress.postalCode AS BillingAddress_postalCode,
    BillingAddress.country AS BillingAddress_country,
    BillingAddress.geo.latitude AS BillingAddress_geo_latitude,
    BillingAddress.geo.longitude AS BillingAddress_geo_longitude
FROM accounts
