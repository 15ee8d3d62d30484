SELECT *, consenting_versions BETWEEN 1 AND versions - 1 AS consent_disagrees
FROM (
    SELECT lower(email) AS email, count(*) AS records, count(DISTINCT record) AS versions,
        count(DISTINCT lower(serialnumber)) AS devices,
        count(DISTINCT record) FILTER (sharewithresearchasofdate IS NOT NULL)
            AS consenting_versions
    FROM customer_landing record
    GROUP BY ALL
)
WHERE email IS NOT NULL AND versions >= 2
