SELECT *, coalesce(lower(email) IN (SELECT lower(email) FROM consenting), false)
    AS consents_elsewhere
FROM customer_landing
WHERE sharewithresearchasofdate IS NULL
