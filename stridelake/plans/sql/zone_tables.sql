consenting AS (SELECT * FROM customer_landing WHERE sharewithresearchasofdate IS NOT NULL),
trusted_phone AS (
    SELECT * FROM accelerometer_landing
    WHERE timestamp_ms IS NOT NULL AND lower(user_email) IN (SELECT lower(email) FROM consenting)
),
curated AS (
    SELECT DISTINCT * FROM consenting
    WHERE lower(email) IN (SELECT lower(user_email) FROM trusted_phone)
),
trusted_device AS (
    SELECT * FROM step_trainer_landing
    WHERE lower(serialnumber) IN (SELECT lower(serialnumber) FROM curated)
),
aligned AS (
    SELECT
        lower(phone.user_email) AS user_email, timestamp_ms, x, y, z,
        lower(device.serialnumber) AS serialnumber, sensorreadingtime, distancefromobject
    FROM trusted_phone phone
    JOIN curated ON lower(curated.email) = lower(phone.user_email)
    JOIN trusted_device device
        ON lower(device.serialnumber) = lower(curated.serialnumber)
        AND sensorreadingtime = timestamp_ms
),
usable AS (
    SELECT * FROM aligned
    WHERE distancefromobject BETWEEN 0 AND 2000 AND isfinite(x) AND isfinite(y) AND isfinite(z)
)
