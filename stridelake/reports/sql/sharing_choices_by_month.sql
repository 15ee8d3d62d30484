WITH persons AS (
    SELECT min(registrationdate) AS first_ms,
        min(sharewithresearchasofdate) AS research_ms,
        min(sharewithpublicasofdate) AS public_ms,
        min(sharewithfriendsasofdate) AS friends_ms
    FROM customer_landing WHERE email IS NOT NULL GROUP BY lower(email)
)
SELECT coalesce(first_month, 'all') AS cohort, count(*) AS people,
    count(research_ms) AS with_research, count(public_ms) AS with_public,
    count(friends_ms) AS with_friends
FROM (
    SELECT *, CASE WHEN first_ms BETWEEN 0 AND 253402300799999
        THEN strftime(epoch_ms(first_ms), '%Y-%m') ELSE 'unknown' END AS first_month
    FROM persons
)
GROUP BY ROLLUP (first_month)
