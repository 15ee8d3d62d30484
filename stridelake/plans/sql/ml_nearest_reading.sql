WITH device AS (
    SELECT DISTINCT lower(serialnumber) AS serialnumber, sensorreadingtime, distancefromobject
    FROM step_trainer_landing
),
owners AS (
    SELECT DISTINCT lower(email) AS email, lower(serialnumber) AS serialnumber FROM consenting
),
pairs AS (
    SELECT
        email AS user_email, timestamp_ms, x, y, z,
        serialnumber, sensorreadingtime, distancefromobject,
        sensorreadingtime::HUGEINT - timestamp_ms AS lag
    FROM device
    JOIN owners USING (serialnumber)
    JOIN accelerometer_landing phone ON lower(phone.user_email) = email
)
SELECT * EXCLUDE (lag), lag::BIGINT AS lag_ms
FROM pairs
WHERE abs(lag) <= 100
QUALIFY row_number() OVER (
    PARTITION BY user_email, serialnumber, sensorreadingtime, distancefromobject
    ORDER BY abs(lag), timestamp_ms, x NULLS LAST, y NULLS LAST, z NULLS LAST
) = 1
