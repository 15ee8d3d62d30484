WITH sensor AS (
    SELECT 'accelerometer' AS source, lower(user_email) AS sensor_key, count(*) AS readings
    FROM accelerometer_landing GROUP BY ALL
    UNION ALL
    SELECT 'step_trainer', lower(serialnumber), count(*) FROM step_trainer_landing GROUP BY ALL
),
known AS (
    SELECT 'accelerometer' AS source, lower(email) AS spelled FROM customer_landing
    UNION SELECT 'step_trainer', lower(serialnumber) FROM customer_landing
)
SELECT sensor.source, sensor_key, min(spelled) AS customer_key, readings
FROM sensor
JOIN known ON sensor.source = known.source AND trim(sensor_key, ' ') = trim(spelled, ' ')
WHERE trim(sensor_key, ' ') <> ''
GROUP BY sensor.source, sensor_key, readings
HAVING NOT bool_or(spelled = sensor_key)
