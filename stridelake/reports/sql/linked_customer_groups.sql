WITH RECURSIVE links AS (
    SELECT DISTINCT lower(email) AS person, lower(serialnumber) AS device
    FROM customer_landing WHERE email IS NOT NULL
),
bridges AS (
    SELECT DISTINCT one.device, other.device AS neighbour
    FROM links one JOIN links other USING (person)
),
reached (device, first_owner) AS (
    SELECT device, min(person) FROM links WHERE device IS NOT NULL GROUP BY device
    UNION SELECT neighbour, first_owner FROM reached JOIN bridges USING (device)
),
members AS (
    SELECT person, coalesce(min(first_owner), person) AS group_email
    FROM links LEFT JOIN reached USING (device) GROUP BY person
),
totals AS (
    SELECT group_email, count(DISTINCT person) AS group_people,
        count(DISTINCT device) AS group_devices,
        count(DISTINCT person) FILTER (person IN (SELECT lower(email) FROM consenting))
            AS group_consenting
    FROM members JOIN links USING (person) GROUP BY group_email
)
SELECT person AS email, totals.* FROM members JOIN totals USING (group_email)
