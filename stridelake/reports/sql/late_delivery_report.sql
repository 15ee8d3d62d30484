WITH delays AS (
    SELECT source, landed_ms, landed_ms::HUGEINT - max(as_bigint) FILTER (
        json_key = CASE source WHEN 'accelerometer' THEN 'timestamp' ELSE 'sensorReadingTime' END
    ) AS delay
    FROM entries
    WHERE source <> 'customer'
    GROUP BY source, file_path, line_no, landed_ms
)
SELECT source,
    CASE WHEN landed_ms BETWEEN 0 AND 253402300799999 THEN epoch_ms(landed_ms)::DATE END
        AS landed_date,
    count(*) AS records,
    count(*) FILTER (delay IS NULL) AS without_time,
    count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (delay > 3600000) AS over_hour,
    count(*) FILTER (delay > 86400000) AS over_day
FROM delays
GROUP BY ALL
