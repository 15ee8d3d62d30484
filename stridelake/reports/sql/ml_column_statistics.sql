WITH cells AS (
    SELECT unnest(['x', 'y', 'z', 'distancefromobject']) AS column_name,
        unnest([x, y, z, distancefromobject]) AS cell, distancefromobject AS distance
    FROM usable
)
SELECT column_name, count(cell) AS row_count, min(cell) AS min_value, max(cell) AS max_value,
    avg(cell) AS mean_value, stddev_pop(cell) AS std_value,
    CASE WHEN min(cell) < max(cell) AND min(distance) < max(distance) THEN corr(cell, distance) END
        AS distance_correlation
FROM (SELECT unnest(['x', 'y', 'z', 'distancefromobject']) AS column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
