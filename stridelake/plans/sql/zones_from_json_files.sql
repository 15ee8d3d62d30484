SELECT
    lower(user_email) AS user_email, timestamp_ms, x, y, z,
    lower(device.serialnumber) AS serialnumber, sensorreadingtime, distancefromobject
FROM (SELECT DISTINCT * FROM customer_records WHERE sharewithresearchasofdate IS NOT NULL) person
JOIN accelerometer_records ON lower(user_email) = lower(email)
JOIN step_trainer_records device
    ON lower(device.serialnumber) = lower(person.serialnumber) AND sensorreadingtime = timestamp_ms
