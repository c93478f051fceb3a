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
)
SELECT here AS email, min(there) AS person, count(*) AS addresses FROM reached GROUP BY here
