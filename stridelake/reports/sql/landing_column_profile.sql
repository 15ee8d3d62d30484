WITH names (table_name, column_name) AS (
    SELECT 'customer_landing', column_name FROM (DESCRIBE customer_landing)
    UNION ALL SELECT 'accelerometer_landing', column_name FROM (DESCRIBE accelerometer_landing)
    UNION ALL SELECT 'step_trainer_landing', column_name FROM (DESCRIBE step_trainer_landing)
),
cells AS (
    SELECT 'customer_landing' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_landing)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'accelerometer_landing', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM accelerometer_landing)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'step_trainer_landing', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM step_trainer_landing)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
    count(cells.table_name) AS row_count,
    count(cells.table_name) - count(cell) AS null_count,
    count(*) FILTER (cell = '') AS empty_count,
    count(DISTINCT CASE
        WHEN column_name IN ('x', 'y', 'z') AND cell IN ('-0.0', '-nan') THEN cell[2:] ELSE cell
    END) AS distinct_count
FROM names LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
