SELECT * FROM trusted_phone
