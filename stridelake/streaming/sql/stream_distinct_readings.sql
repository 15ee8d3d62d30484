SELECT DISTINCT sensorreadingtime, lower(serialnumber) AS serialnumber, distancefromobject
FROM step_trainer_landing
WHERE serialnumber IS NOT NULL AND sensorreadingtime IS NOT NULL
