WITH shared AS (
    SELECT lower(serialnumber) AS device, count(DISTINCT lower(email)) AS people,
        count(DISTINCT lower(email)) FILTER (person IS NULL) AS people_without_consent
    FROM customer_landing
    LEFT JOIN (SELECT DISTINCT lower(email) AS person FROM consenting) ON lower(email) = person
    WHERE serialnumber IS NOT NULL
    GROUP BY ALL
)
SELECT device AS serialnumber, people, people_without_consent,
    count(trusted_device.serialnumber) AS trusted_readings,
    people_without_consent > 0 AND trusted_readings > 0 AS at_risk
FROM shared LEFT JOIN trusted_device ON lower(trusted_device.serialnumber) = device
WHERE people >= 2
GROUP BY device, people, people_without_consent
