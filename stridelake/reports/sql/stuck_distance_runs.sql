WITH per_instant AS (
    SELECT lower(serialnumber) AS device, sensorreadingtime AS instant,
        min(distancefromobject) AS distance
    FROM step_trainer_landing
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device ORDER BY instant)
        - row_number() OVER (PARTITION BY device, distance ORDER BY instant) AS run_no
    FROM per_instant
)
SELECT device AS serialnumber, min(instant) AS start_ms, max(instant) AS end_ms,
    distance AS distancefromobject, count(*) AS instants
FROM numbered
GROUP BY device, distance, run_no
HAVING count(*) >= 10
