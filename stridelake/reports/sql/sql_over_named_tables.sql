SELECT person AS email, count(DISTINCT device) AS devices, count(serialnumber) AS step_readings
FROM (SELECT DISTINCT lower(email) AS person, lower(serialnumber) AS device FROM consenting)
LEFT JOIN step_trainer_landing ON lower(serialnumber) = device
WHERE person IS NOT NULL
GROUP BY person
