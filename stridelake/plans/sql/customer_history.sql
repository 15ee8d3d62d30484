WITH versions AS (
    SELECT lower(email) AS email_key, *
    FROM (SELECT * FROM customer_landing UNION ALL SELECT * FROM customer_records)
    WHERE email IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY email_key, lastupdatedate
        ORDER BY sharewithresearchasofdate IS NOT NULL,
            customername NULLS FIRST, email, phone NULLS FIRST, birthday NULLS FIRST,
            serialnumber NULLS FIRST, registrationdate NULLS FIRST, sharewithresearchasofdate,
            sharewithpublicasofdate NULLS FIRST, sharewithfriendsasofdate NULLS FIRST
    ) = 1
)
SELECT *, lead(lastupdatedate) OVER in_order AS valid_to_ms,
    CASE (sharewithresearchasofdate IS NOT NULL)::INTEGER
        - (lag(sharewithresearchasofdate) OVER in_order IS NOT NULL)::INTEGER
        WHEN 1 THEN 'given'
        WHEN -1 THEN 'withdrawn'
    END AS consent_change
FROM versions
WINDOW in_order AS (PARTITION BY email_key ORDER BY lastupdatedate NULLS FIRST)
