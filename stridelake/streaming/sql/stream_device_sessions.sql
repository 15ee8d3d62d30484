WITH marked AS (
    SELECT lower(serialnumber) AS device, sensorreadingtime AS instant,
        coalesce(sensorreadingtime::HUGEINT - lag(sensorreadingtime) OVER (
            PARTITION BY lower(serialnumber) ORDER BY sensorreadingtime
        ) > 60000, true) AS opens
    FROM step_trainer_landing
    WHERE serialnumber IS NOT NULL AND sensorreadingtime IS NOT NULL
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY device ORDER BY instant) AS session_no
    FROM marked
)
SELECT device AS serialnumber, min(instant) AS start_ms, max(instant) AS end_ms,
    count(*) AS readings
FROM numbered
GROUP BY device, session_no
