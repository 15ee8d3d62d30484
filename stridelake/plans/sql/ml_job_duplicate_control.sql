WITH row_keys AS (
    SELECT count(*) AS all_rows, count(DISTINCT (x, y, z, distancefromobject)) AS distinct_rows
    FROM aligned GROUP BY user_email, timestamp_ms, serialnumber
)
SELECT 'keep_all' AS setting, coalesce(sum(all_rows), 0)::BIGINT AS row_count,
    count(*) AS row_keys, count(*) FILTER (all_rows > 1) AS repeated_keys
FROM row_keys
UNION ALL
SELECT 'distinct_inputs', coalesce(sum(distinct_rows), 0)::BIGINT, count(*),
    count(*) FILTER (distinct_rows > 1)
FROM row_keys
UNION ALL
SELECT 'one_row_per_key', count(*), count(*), 0 FROM row_keys
