WITH per_instant AS (
    SELECT lower(serialnumber) AS serialnumber, sensorreadingtime AS instant,
        min(distancefromobject) AS distance
    FROM trusted_device
    WHERE sensorreadingtime IS NOT NULL AND distancefromobject BETWEEN 0 AND 2000
    GROUP BY ALL
),
marked AS (
    SELECT *, distance < 250 AND lag(distance) OVER in_order >= 250
        AND instant::HUGEINT - lag(instant) OVER in_order <= 2000 AS is_step
    FROM per_instant
    WINDOW in_order AS (PARTITION BY serialnumber ORDER BY instant)
)
SELECT serialnumber,
    CASE WHEN instant BETWEEN 0 AND 253402300799999 THEN epoch_ms(instant)::DATE END
        AS reading_date,
    count(*) AS instants, count(*) FILTER (is_step) AS steps
FROM marked
GROUP BY ALL
