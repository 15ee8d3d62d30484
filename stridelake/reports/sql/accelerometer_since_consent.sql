SELECT phone.*, consent_ms
FROM accelerometer_landing phone
JOIN (
    SELECT lower(email) AS person, min(sharewithresearchasofdate) AS consent_ms
    FROM customer_landing GROUP BY ALL
) ON lower(user_email) = person
WHERE timestamp_ms >= consent_ms
