SELECT email, serialnumber, sharewithresearchasofdate,
    sharewithpublicasofdate IS NOT NULL AS shares_publicly
FROM consenting
