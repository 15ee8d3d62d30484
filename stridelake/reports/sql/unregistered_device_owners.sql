WITH unregistered AS (
    SELECT DISTINCT lower(reading.serialnumber) AS serialnumber, sensorreadingtime
    FROM step_trainer_landing reading
    ANTI JOIN customer_landing person ON lower(person.serialnumber) = lower(reading.serialnumber)
    WHERE reading.serialnumber <> ''
),
shares AS (
    SELECT serialnumber, lower(user_email) AS user_email,
        count(DISTINCT timestamp_ms) AS shared_instants
    FROM unregistered JOIN trusted_phone ON timestamp_ms = sensorreadingtime
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY serialnumber) AS candidates
FROM shares
WHERE shared_instants >= 5
QUALIFY row_number() OVER (PARTITION BY serialnumber ORDER BY shared_instants DESC, user_email) = 1
