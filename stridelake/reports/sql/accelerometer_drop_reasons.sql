SELECT reading_date, outcome, count(*) AS readings
FROM (
    SELECT
        CASE WHEN timestamp_ms BETWEEN 0 AND 253402300799999 THEN epoch_ms(timestamp_ms)::DATE END
            AS reading_date,
        CASE
            WHEN user_email IS NULL THEN 'no_user'
            WHEN timestamp_ms IS NULL THEN 'no_time'
            WHEN lower(user_email) IN (SELECT lower(email) FROM consenting) THEN 'trusted'
            WHEN lower(user_email) IN (SELECT lower(email) FROM customer_landing) THEN 'no_consent'
            ELSE 'unknown_user'
        END AS outcome
    FROM accelerometer_landing
)
GROUP BY ALL
