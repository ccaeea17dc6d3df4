SELECT DISTINCT AccountId, Channel, Subject FROM activities
