SELECT 1 AS stage_no, 'registered' AS stage, count(DISTINCT lower(email)) AS people
FROM customer_landing
UNION ALL SELECT 2, 'consenting', count(DISTINCT lower(email)) FROM consenting
UNION ALL SELECT 3, 'curated', count(DISTINCT lower(email)) FROM curated
UNION ALL
SELECT 4, 'with_device_readings', count(DISTINCT lower(email)) FROM curated
WHERE lower(serialnumber) IN (SELECT lower(serialnumber) FROM step_trainer_landing)
UNION ALL SELECT 5, 'aligned', count(DISTINCT user_email) FROM aligned
