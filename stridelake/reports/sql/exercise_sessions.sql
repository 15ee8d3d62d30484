WITH marked AS (
    SELECT lower(user_email) AS person, timestamp_ms, sqrt(x * x + y * y + z * z) AS magnitude,
        coalesce(timestamp_ms::HUGEINT - lag(timestamp_ms) OVER (
            PARTITION BY lower(user_email) ORDER BY timestamp_ms
        ) > 60000, true) AS opens
    FROM trusted_phone
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY person ORDER BY timestamp_ms) AS session_no
    FROM marked
)
SELECT person AS user_email, min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms,
    count(*) AS readings,
    avg(magnitude) FILTER (isfinite(magnitude)) AS mean_magnitude,
    max(magnitude) FILTER (isfinite(magnitude)) AS peak_magnitude
FROM numbered
GROUP BY person, session_no
