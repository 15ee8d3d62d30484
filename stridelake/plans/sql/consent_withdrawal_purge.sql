WITH latest AS (
    SELECT * FROM customer_landing
    QUALIFY rank() OVER (PARTITION BY lower(email) ORDER BY lastupdatedate DESC NULLS LAST) = 1
),
consenting_after AS (
    SELECT * FROM consenting
    ANTI JOIN (SELECT lower(email) AS person FROM latest WHERE sharewithresearchasofdate IS NULL)
        ON lower(email) = person
),
phone_after AS (
    SELECT * FROM accelerometer_landing
    WHERE timestamp_ms IS NOT NULL
        AND lower(user_email) IN (SELECT lower(email) FROM consenting_after)
),
curated_after AS (
    SELECT DISTINCT * FROM consenting_after
    WHERE lower(email) IN (SELECT lower(user_email) FROM phone_after)
),
device_after AS (
    SELECT * FROM step_trainer_landing
    WHERE lower(serialnumber) IN (SELECT lower(serialnumber) FROM curated_after)
),
aligned_after AS (
    SELECT timestamp_ms
    FROM phone_after
    JOIN curated_after person ON lower(email) = lower(user_email)
    JOIN device_after device
        ON lower(device.serialnumber) = lower(person.serialnumber)
        AND sensorreadingtime = timestamp_ms
),
sizes (table_name, rows_before, rows_after) AS (
    SELECT 'customer_trusted', (SELECT count(*) FROM consenting), count(*) FROM consenting_after
    UNION ALL
    SELECT 'accelerometer_trusted', (SELECT count(*) FROM trusted_phone), count(*) FROM phone_after
    UNION ALL
    SELECT 'customer_curated', (SELECT count(*) FROM curated), count(*) FROM curated_after
    UNION ALL
    SELECT 'step_trainer_trusted', (SELECT count(*) FROM trusted_device), count(*) FROM device_after
    UNION ALL
    SELECT 'machine_learning_curated', (SELECT count(*) FROM aligned), count(*) FROM aligned_after
)
SELECT table_name, rows_before, rows_before - rows_after AS rows_removed, rows_after FROM sizes
