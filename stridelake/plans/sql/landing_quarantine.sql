WITH checked AS (
    SELECT source, file_path, line_no,
        bool_or(as_text <> '' AND CASE declared_type
            WHEN 'bigint' THEN as_bigint IS NULL
            WHEN 'int' THEN try_cast(as_bigint AS INTEGER) IS NULL
            WHEN 'double' THEN as_double IS NULL
        END) AS unfit
    FROM entries JOIN declared USING (source, json_key)
    GROUP BY ALL
)
SELECT source, file_path, line_no,
    CASE
        WHEN NOT is_record THEN 'malformed'
        WHEN checked.line_no IS NULL THEN 'no_known_key'
        WHEN unfit THEN 'unfit_value'
    END AS reason,
    raw_line
FROM lines LEFT JOIN checked USING (source, file_path, line_no)
WHERE NOT regexp_full_match(raw_line, '[ \t]*') AND reason IS NOT NULL
