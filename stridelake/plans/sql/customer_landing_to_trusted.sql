SELECT * FROM consenting
