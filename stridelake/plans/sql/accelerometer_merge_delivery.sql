SELECT *, false AS added FROM trusted_phone
UNION ALL
SELECT min(user_email), timestamp_ms, x, y, z, true
FROM accelerometer_records delivered
WHERE timestamp_ms IS NOT NULL
    AND lower(user_email) IN (SELECT lower(email) FROM consenting)
    AND NOT EXISTS (
        SELECT * FROM trusted_phone known
        WHERE lower(known.user_email) = lower(delivered.user_email)
            AND known.timestamp_ms = delivered.timestamp_ms
            AND known.x IS NOT DISTINCT FROM delivered.x
            AND known.y IS NOT DISTINCT FROM delivered.y
            AND known.z IS NOT DISTINCT FROM delivered.z
    )
GROUP BY lower(user_email), timestamp_ms, x, y, z
