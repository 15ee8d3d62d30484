SELECT * FROM aligned
QUALIFY row_number() OVER (
    PARTITION BY user_email, timestamp_ms, serialnumber
    ORDER BY x NULLS LAST, y NULLS LAST, z NULLS LAST, distancefromobject NULLS LAST
) = 1
