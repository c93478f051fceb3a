WITH RECURSIVE people AS (
    SELECT DISTINCT email, lower(trim(email, ' ')) AS folded, birthDay,
           regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM records WHERE trim(email, ' ') <> ''
),
links AS (
    SELECT a.email AS here, b.email AS there FROM people a JOIN people b USING (folded)
    UNION
    SELECT a.email, b.email FROM people a JOIN people b USING (birthDay, digits)
    WHERE birthDay <> '' AND len(digits) = 10 AND digits <> '0000000000'
),
reached AS (
    SELECT here, there FROM links
    UNION
    SELECT reached.here, links.there FROM reached JOIN links ON reached.there = links.here
),
owners AS (SELECT lower(trim(here, ' ')) AS address, min(there) AS root FROM reached GROUP BY address),
owned AS (
    SELECT coalesce(root, lower(trim(customer, ' '))) AS person, risk_time, score, list(customer) AS spellings
    FROM readings LEFT JOIN owners ON lower(trim(customer, ' ')) = address
    GROUP BY ALL
)
SELECT person, list_unique(flatten(list(spellings)))::BIGINT AS scored_addresses, count(*) AS readings,
       min(risk_time) AS first_time, max(risk_time) AS last_time, avg(score) AS mean_score
FROM owned
GROUP BY person
