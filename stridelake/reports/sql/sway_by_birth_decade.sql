WITH sways AS (
    SELECT lower(user_email) AS person, stddev_pop(x) AS sway
    FROM trusted_phone WHERE x BETWEEN -20 AND 20
    GROUP BY person HAVING count(*) >= 20
),
births AS (
    SELECT lower(email) AS person, min(CASE
        WHEN regexp_full_match(birthday, '(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}')
        THEN birthday[1:4]::INTEGER
    END) AS birth_year
    FROM consenting GROUP BY person
)
SELECT birth_year // 10 * 10 AS birth_decade, count(*) AS people, avg(sway) AS mean_sway
FROM sways JOIN births USING (person)
GROUP BY ALL
