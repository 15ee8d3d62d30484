declared (source, json_key, declared_type) AS (
    SELECT 'customer', unnest(['customerName', 'email', 'phone', 'birthDay', 'serialNumber']),
        'string'
    UNION ALL SELECT 'customer', unnest([
        'registrationDate', 'lastUpdateDate',
        'shareWithResearchAsOfDate', 'shareWithPublicAsOfDate', 'shareWithFriendsAsOfDate'
    ]), 'bigint'
    UNION ALL SELECT 'accelerometer', 'user', 'string'
    UNION ALL SELECT 'accelerometer', 'timestamp', 'bigint'
    UNION ALL SELECT 'accelerometer', unnest(['x', 'y', 'z']), 'double'
    UNION ALL SELECT 'step_trainer', 'sensorReadingTime', 'bigint'
    UNION ALL SELECT 'step_trainer', 'serialNumber', 'string'
    UNION ALL SELECT 'step_trainer', 'distanceFromObject', 'int'
),
lines AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN json_type(raw_line) = 'OBJECT' ELSE false END
        AS is_record
    FROM (
        SELECT 'customer' AS source, * FROM customer_lines
        UNION ALL SELECT 'accelerometer', * FROM accelerometer_lines
        UNION ALL SELECT 'step_trainer', * FROM step_trainer_lines
    )
),
objects AS MATERIALIZED (SELECT * FROM lines WHERE is_record),
entries AS (
    SELECT
        source, file_path, line_no, landed_ms, json_key,
        json_type(raw_line, '/' || json_key) AS value_type,
        json_extract_string(raw_line, '/' || json_key) AS as_text,
        CASE WHEN regexp_full_match(as_text, '-?(0|[1-9][0-9]*)')
            THEN try_cast(as_text AS BIGINT) END AS as_bigint,
        CASE WHEN regexp_full_match(as_text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN try_cast(as_text AS DOUBLE) END AS as_double
    -- The null key gives an object without keys a row as well.
    FROM (SELECT *, unnest(list_append(json_keys(raw_line), NULL)) AS json_key FROM objects)
),
landed_customers AS (
    SELECT
        landed_ms,
        max(as_text) FILTER (json_key = 'customerName') AS customername,
        max(as_text) FILTER (json_key = 'email') AS email,
        max(as_text) FILTER (json_key = 'phone') AS phone,
        max(as_text) FILTER (json_key = 'birthDay') AS birthday,
        max(as_text) FILTER (json_key = 'serialNumber') AS serialnumber,
        max(as_bigint) FILTER (json_key = 'registrationDate') AS registrationdate,
        max(as_bigint) FILTER (json_key = 'lastUpdateDate') AS lastupdatedate,
        max(as_bigint) FILTER (json_key = 'shareWithResearchAsOfDate') AS sharewithresearchasofdate,
        max(as_bigint) FILTER (json_key = 'shareWithPublicAsOfDate') AS sharewithpublicasofdate,
        max(as_bigint) FILTER (json_key = 'shareWithFriendsAsOfDate') AS sharewithfriendsasofdate,
        max(as_text) FILTER (json_key = 'shareWithResearchAsOfDate') AS consent_text
    FROM entries WHERE source = 'customer' GROUP BY file_path, line_no, landed_ms
),
landed_phone AS (
    SELECT
        landed_ms,
        max(as_text) FILTER (json_key = 'user') AS user_email,
        max(as_bigint) FILTER (json_key = 'timestamp') AS timestamp_ms,
        max(as_double) FILTER (json_key = 'x') AS x,
        max(as_double) FILTER (json_key = 'y') AS y,
        max(as_double) FILTER (json_key = 'z') AS z
    FROM entries WHERE source = 'accelerometer' GROUP BY file_path, line_no, landed_ms
),
landed_device AS (
    SELECT
        landed_ms,
        max(as_bigint) FILTER (json_key = 'sensorReadingTime') AS sensorreadingtime,
        max(as_text) FILTER (json_key = 'serialNumber') AS serialnumber,
        max(try_cast(as_bigint AS INTEGER)) FILTER (json_key = 'distanceFromObject')
            AS distancefromobject
    FROM entries WHERE source = 'step_trainer' GROUP BY file_path, line_no, landed_ms
),
customer_text_records AS (SELECT * EXCLUDE (landed_ms) FROM landed_customers),
accelerometer_records AS (SELECT * EXCLUDE (landed_ms) FROM landed_phone),
step_trainer_records AS (SELECT * EXCLUDE (landed_ms) FROM landed_device),
customer_records AS (SELECT * EXCLUDE (consent_text) FROM customer_text_records)
