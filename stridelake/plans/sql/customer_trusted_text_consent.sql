SELECT * EXCLUDE (consent_text) REPLACE (consent_text AS sharewithresearchasofdate)
FROM customer_text_records
WHERE consent_text <> ''
