SELECT * FROM accelerometer_landing
WHERE timestamp_ms IS NOT NULL AND lower(user_email) IN (
    SELECT lower(email) FROM customer_records WHERE sharewithresearchasofdate IS NOT NULL
    EXCEPT SELECT lower(email) FROM consenting
)
