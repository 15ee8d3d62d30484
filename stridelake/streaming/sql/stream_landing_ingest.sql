SELECT source, file_path, max(landed_ms) AS landed_ms,
    count(*) FILTER (is_record) AS records,
    count(*) FILTER (regexp_full_match(raw_line, '[ \t]*')) AS blank_lines,
    count(*) - records - blank_lines AS malformed_lines
FROM lines
GROUP BY source, file_path
