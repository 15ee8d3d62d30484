WITH versions AS (
    SELECT lower(email) AS email_key, *, true AS stored FROM customer_landing
    UNION ALL SELECT lower(email), *, false FROM customer_records
)
SELECT * EXCLUDE (stored),
    CASE
        WHEN stored THEN 'unchanged'
        WHEN bool_or(stored) OVER (PARTITION BY email_key) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM versions
WHERE email_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY email_key
    ORDER BY lastupdatedate DESC NULLS LAST, sharewithresearchasofdate IS NOT NULL,
        customername NULLS FIRST, email, phone NULLS FIRST, birthday NULLS FIRST,
        serialnumber NULLS FIRST, registrationdate NULLS FIRST, sharewithresearchasofdate,
        sharewithpublicasofdate NULLS FIRST, sharewithfriendsasofdate NULLS FIRST, stored DESC
) = 1
