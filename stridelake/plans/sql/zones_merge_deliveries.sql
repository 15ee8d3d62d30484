-- All zones are built three times: from the rows known after 0, 1 and 2 deliveries.
WITH stages (stage, until_ms) AS (
    VALUES (0, NULL), (1, 1712534399999), (2, 9223372036854775807)
),
customers AS (
    SELECT * EXCLUDE (until_ms) FROM stages, customer_landing
    UNION ALL
    SELECT * EXCLUDE (until_ms, landed_ms, consent_text)
    FROM stages JOIN landed_customers ON landed_ms <= until_ms
),
withdrawn AS (
    SELECT stage, lower(email) AS person FROM customers
    QUALIFY sharewithresearchasofdate IS NULL
        AND rank() OVER (PARTITION BY stage, person ORDER BY lastupdatedate DESC NULLS LAST) = 1
),
customers_kept AS (
    SELECT * FROM customers c
    ANTI JOIN withdrawn w ON c.stage = w.stage AND lower(email) = person
    WHERE sharewithresearchasofdate IS NOT NULL
),
phone_kept AS (
    SELECT * FROM (
        SELECT * EXCLUDE (until_ms) FROM stages, accelerometer_landing
        UNION ALL
        SELECT * EXCLUDE (until_ms, landed_ms) FROM stages JOIN landed_phone ON landed_ms <= until_ms
    ) p
    SEMI JOIN customers_kept c ON c.stage = p.stage AND lower(email) = lower(user_email)
    WHERE timestamp_ms IS NOT NULL
),
curated_kept AS (
    SELECT DISTINCT * FROM customers_kept c
    SEMI JOIN phone_kept p ON c.stage = p.stage AND lower(email) = lower(user_email)
),
device_kept AS (
    SELECT * FROM (
        SELECT * EXCLUDE (until_ms) FROM stages, step_trainer_landing
        UNION ALL
        SELECT * EXCLUDE (until_ms, landed_ms)
        FROM stages JOIN landed_device ON landed_ms <= until_ms
    ) d
    SEMI JOIN curated_kept c ON c.stage = d.stage AND lower(c.serialnumber) = lower(d.serialnumber)
),
stored (table_name, stage, content) AS (
    SELECT 'customer_trusted', stage, struct_update(t, stage := 0)::JSON FROM customers_kept t
    UNION ALL
    SELECT 'accelerometer_trusted', stage, struct_update(t, stage := 0)::JSON FROM phone_kept t
    UNION ALL
    SELECT 'customer_curated', stage, struct_update(t, stage := 0)::JSON FROM curated_kept t
    UNION ALL
    SELECT 'step_trainer_trusted', stage, struct_update(t, stage := 0)::JSON FROM device_kept t
    UNION ALL
    SELECT 'machine_learning_curated', c.stage,
        json_array(lower(email), timestamp_ms, x, y, z, lower(c.serialnumber), distancefromobject)
    FROM curated_kept c
    JOIN phone_kept p ON p.stage = c.stage AND lower(email) = lower(user_email)
    JOIN device_kept d
        ON d.stage = c.stage
        AND lower(d.serialnumber) = lower(c.serialnumber)
        AND sensorreadingtime = timestamp_ms
),
balances AS (
    SELECT stage + is_before AS delivery_no, table_name,
        sum(1 - is_before) AS copies, sum(1 - 2 * is_before) AS gain
    FROM stored, (VALUES (0), (1)) sides (is_before)
    GROUP BY delivery_no, table_name, content
)
SELECT delivery_no, table_name,
    sum(greatest(gain, 0))::BIGINT AS rows_added,
    sum(greatest(-gain, 0))::BIGINT AS rows_removed,
    coalesce(sum(copies), 0)::BIGINT AS rows_after
FROM (VALUES (1), (2)) deliveries (delivery_no)
JOIN (
    VALUES ('customer_trusted'), ('accelerometer_trusted'), ('customer_curated'),
        ('step_trainer_trusted'), ('machine_learning_curated')
) zones (table_name) ON true
LEFT JOIN balances USING (delivery_no, table_name)
GROUP BY ALL
