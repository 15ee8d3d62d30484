WITH consenting_after AS (
    SELECT * FROM (SELECT * FROM customer_landing UNION ALL SELECT * FROM customer_records)
    WHERE sharewithresearchasofdate IS NOT NULL
),
phone_after AS (
    SELECT *
    FROM (SELECT * FROM accelerometer_landing UNION ALL SELECT * FROM accelerometer_records)
    WHERE timestamp_ms IS NOT NULL
        AND lower(user_email) IN (SELECT lower(email) FROM consenting_after)
),
curated_after AS (
    SELECT DISTINCT * FROM consenting_after
    WHERE lower(email) IN (SELECT lower(user_email) FROM phone_after)
),
device_after AS (
    SELECT * FROM (SELECT * FROM step_trainer_landing UNION ALL SELECT * FROM step_trainer_records)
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
sizes AS (
    SELECT 'customer_trusted' AS table_name, (SELECT count(*) FROM consenting) AS rows_before,
        count(*) AS rows_after
    FROM consenting_after
    UNION ALL
    SELECT 'accelerometer_trusted', (SELECT count(*) FROM trusted_phone), count(*) FROM phone_after
    UNION ALL
    SELECT 'customer_curated', (SELECT count(*) FROM curated), count(*) FROM curated_after
    UNION ALL
    SELECT 'step_trainer_trusted', (SELECT count(*) FROM trusted_device), count(*) FROM device_after
    UNION ALL
    SELECT 'machine_learning_curated', (SELECT count(*) FROM aligned), count(*) FROM aligned_after
)
-- A delivery only adds rows.
SELECT table_name, rows_after - rows_before AS missing_rows, 0::BIGINT AS surplus_rows,
    missing_rows = 0 AS up_to_date
FROM sizes
