SELECT
    try_cast(timestamp_ms::HUGEINT - (timestamp_ms % 3600000 + 3600000) % 3600000 AS BIGINT)
        AS hour_start_ms,
    count(*) AS readings, count(person) AS trusted_readings,
    count(DISTINCT person) AS trusted_people
FROM accelerometer_landing
LEFT JOIN (SELECT DISTINCT lower(email) AS person FROM consenting) ON lower(user_email) = person
WHERE timestamp_ms IS NOT NULL
GROUP BY ALL
