WITH measured AS (
    SELECT lower(user_email) AS person, timestamp_ms, sqrt(x * x + y * y + z * z) AS magnitude
    FROM trusted_phone
    WHERE isfinite(magnitude)
),
centred AS (
    SELECT *, median(magnitude) OVER (PARTITION BY person) AS median_magnitude FROM measured
)
SELECT person AS user_email, timestamp_ms, magnitude, median_magnitude,
    median(abs(magnitude - median_magnitude)) OVER (PARTITION BY person) AS spread
FROM centred
QUALIFY spread > 0 AND abs(magnitude - median_magnitude) > 10 * spread
