WITH device AS (
    SELECT DISTINCT lower(serialnumber) AS serialnumber, sensorreadingtime::HUGEINT AS device_ms
    FROM step_trainer_landing WHERE sensorreadingtime IS NOT NULL
),
phone AS (
    SELECT DISTINCT lower(serialnumber) AS serialnumber, timestamp_ms
    FROM consenting JOIN accelerometer_landing ON lower(email) = lower(user_email)
),
lags AS (
    SELECT serialnumber, device_ms - timestamp_ms AS lag, count(*) AS pairs
    FROM device JOIN phone USING (serialnumber)
    WHERE timestamp_ms BETWEEN device_ms - 1000 AND device_ms + 1000
    GROUP BY ALL
)
SELECT serialnumber, lag::BIGINT AS offset_ms, pairs AS pairs_at_offset,
    max(CASE WHEN lag = 0 THEN pairs ELSE 0 END) OVER (PARTITION BY serialnumber) AS pairs_at_zero,
    device_instants
FROM lags
JOIN (SELECT serialnumber, count(*) AS device_instants FROM device GROUP BY ALL)
    USING (serialnumber)
QUALIFY row_number() OVER (PARTITION BY serialnumber ORDER BY pairs DESC, abs(lag), lag) = 1
