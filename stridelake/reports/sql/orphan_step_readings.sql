SELECT device AS serialnumber,
    CASE
        WHEN device IS NULL THEN 'no_serial'
        WHEN device IN (SELECT lower(serialnumber) FROM consenting) THEN 'no_phone_readings'
        WHEN device IN (SELECT lower(serialnumber) FROM customer_landing) THEN 'no_consent'
        ELSE 'unregistered'
    END AS reason,
    readings
FROM (
    SELECT lower(serialnumber) AS device, count(*) AS readings
    FROM step_trainer_landing GROUP BY ALL
)
ANTI JOIN curated ON device = lower(curated.serialnumber)
