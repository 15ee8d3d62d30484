SELECT person AS email, lastupdatedate, sharewithresearchasofdate,
    CASE
        WHEN sharewithresearchasofdate IS NOT NULL THEN 'given'
        WHEN count(sharewithresearchasofdate) OVER (PARTITION BY person) > 0 THEN 'withdrawn'
        ELSE 'none'
    END AS consent_state
FROM (SELECT lower(email) AS person, * FROM customer_records WHERE email IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY person
    ORDER BY lastupdatedate DESC NULLS LAST, sharewithresearchasofdate NULLS FIRST
) = 1
