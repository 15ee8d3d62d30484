SELECT * FROM trusted_device
