WITH ranked AS (
    SELECT lower(email) AS person, lower(serialnumber) AS device,
        sharewithresearchasofdate AS consent_ms,
        rank() OVER (PARTITION BY lower(email) ORDER BY lastupdatedate DESC NULLS LAST) AS age
    FROM customer_landing WHERE email IS NOT NULL
),
people AS (
    SELECT person, count(*) AS customer_records, count(DISTINCT device) AS devices,
        CASE
            WHEN count(consent_ms) = 0 THEN 'none'
            WHEN bool_or(age = 1 AND consent_ms IS NULL) THEN 'withdrawn'
            ELSE 'given'
        END AS consent_state
    FROM ranked GROUP BY person
),
owned_readings AS (
    SELECT person AS owner_email
    FROM (SELECT DISTINCT person, device FROM ranked)
    JOIN step_trainer_landing ON lower(serialnumber) = device
)
SELECT person AS user_email, consent_state, customer_records,
    (SELECT count(*) FROM accelerometer_landing a WHERE lower(a.user_email) = person)
        AS phone_readings,
    devices,
    (SELECT count(*) FROM owned_readings WHERE owner_email = person) AS device_readings,
    (SELECT count(*) FROM aligned WHERE aligned.user_email = person) AS training_rows
FROM people
