SELECT
    lower(serialnumber) AS serialnumber,
    count(*) AS readings,
    count(*) - count(sensorreadingtime) AS no_time,
    count(*) FILTER (sensorreadingtime BETWEEN 0 AND 86399999) AS reset_clock,
    count(*) - count(distancefromobject) AS no_distance,
    count(*) FILTER (distancefromobject NOT BETWEEN 0 AND 2000) AS error_codes,
    1 - count(*) FILTER (
        sensorreadingtime NOT BETWEEN 0 AND 86399999 AND distancefromobject BETWEEN 0 AND 2000
    ) / count(*) AS fault_share
FROM step_trainer_landing
WHERE serialnumber IS NOT NULL
GROUP BY ALL
HAVING fault_share > 0
