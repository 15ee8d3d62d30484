WITH matched AS (
    SELECT lower(serialnumber) AS device, count(*) AS readings, count(instant) AS matched_readings
    FROM trusted_device
    LEFT JOIN (SELECT DISTINCT serialnumber AS paired, sensorreadingtime AS instant FROM aligned)
        ON lower(serialnumber) = paired AND sensorreadingtime = instant
    GROUP BY ALL
)
SELECT device AS serialnumber, readings, matched_readings,
    (SELECT count(*) FROM aligned WHERE aligned.serialnumber = device) AS aligned_rows,
    matched_readings / readings AS coverage
FROM matched
