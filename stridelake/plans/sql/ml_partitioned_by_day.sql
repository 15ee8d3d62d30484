SELECT *,
    CASE WHEN timestamp_ms BETWEEN 0 AND 253402300799999 THEN epoch_ms(timestamp_ms)::DATE END
        AS reading_date
FROM aligned
