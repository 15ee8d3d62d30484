SELECT serialnumber, sensorreadingtime, count(DISTINCT user_email) AS people,
    min(user_email) AS first_user, max(user_email) AS last_user, count(*) AS aligned_rows
FROM aligned
GROUP BY serialnumber, sensorreadingtime
HAVING people >= 2
