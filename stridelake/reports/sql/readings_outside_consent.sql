WITH records AS (
    SELECT lower(email) AS person, lastupdatedate, sharewithresearchasofdate AS consent_ms,
        coalesce(lastupdatedate::HUGEINT, -(2::HUGEINT << 70)) AS since
    FROM customer_landing
),
withdrawals AS (
    SELECT * FROM records r
    WHERE consent_ms IS NULL AND EXISTS (
        FROM records c WHERE c.person = r.person AND c.since <= r.since AND c.consent_ms IS NOT NULL
    )
),
-- For each reading, the date of the records that were in force when it was taken.
readings AS (
    SELECT lower(user_email) AS person, timestamp_ms,
        (SELECT max(since) FROM records WHERE person = lower(user_email) AND since <= timestamp_ms)
            AS since
    FROM trusted_phone
)
SELECT person AS user_email, consent_ms, withdrawn_ms, count(*) AS trusted_readings,
    count(*) FILTER (timestamp_ms < consent_ms) AS before_consent,
    count(is_out) AS after_withdrawal
FROM readings
JOIN (SELECT person, min(consent_ms) AS consent_ms FROM records GROUP BY ALL) USING (person)
LEFT JOIN (SELECT person, min(lastupdatedate) AS withdrawn_ms FROM withdrawals GROUP BY ALL)
    USING (person)
LEFT JOIN (SELECT DISTINCT person, since, true AS is_out FROM withdrawals) USING (person, since)
GROUP BY ALL
HAVING before_consent + after_withdrawal > 0
