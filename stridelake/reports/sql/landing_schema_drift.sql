SELECT source, json_key,
    CASE
        WHEN value_type = 'VARCHAR' THEN 'string'
        WHEN value_type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(value_type)
        ELSE 'number'
    END AS json_type,
    declared_type IS NOT NULL AS declared,
    count(DISTINCT (file_path, line_no)) AS records,
    min(landed_ms) AS first_landed_ms
FROM entries LEFT JOIN declared USING (source, json_key)
WHERE json_key IS NOT NULL
GROUP BY ALL
