WITH per_instant (source, sensor_key, instant, copies, variants) AS (
    SELECT 'accelerometer', lower(user_email), timestamp_ms, count(*), count(DISTINCT (x, y, z))
    FROM accelerometer_landing GROUP BY ALL
    UNION ALL
    SELECT 'step_trainer', lower(serialnumber), sensorreadingtime, count(*),
        count(DISTINCT [distancefromobject])
    FROM step_trainer_landing GROUP BY ALL
)
SELECT source, sensor_key,
    sum(copies)::BIGINT AS readings,
    count(*) AS instants,
    (sum(copies) - sum(variants))::BIGINT AS exact_repeats,
    count(*) FILTER (variants > 1) AS clashing_instants
FROM per_instant
WHERE sensor_key IS NOT NULL AND instant IS NOT NULL
GROUP BY source, sensor_key
HAVING max(copies) > 1
