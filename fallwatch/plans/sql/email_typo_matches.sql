-- Two texts are one typo apart if leaving a code point out of one gives the other, or if leaving out
-- the same place of both gives the same rest.
WITH addresses AS (
    SELECT DISTINCT email AS address, true AS known FROM records
    UNION ALL
    SELECT DISTINCT customer, false FROM risk_rows ANTI JOIN records ON customer = email WHERE customer IS NOT NULL
),
variants AS (
    SELECT *, if(place = 0, folded, left(folded, place - 1) || substr(folded, place + 1)) AS rest
    FROM (SELECT *, lower(trim(address, ' ')) AS folded, unnest(range(len(folded) + 1)) AS place FROM addresses)
),
near AS (
    SELECT DISTINCT a.address AS customer, b.address AS email, (a.folded <> b.folded)::INT AS distance
    FROM variants a JOIN variants b USING (rest)
    WHERE NOT a.known AND b.known AND (a.place = b.place OR a.place = 0 OR b.place = 0)
)
SELECT customer, first(email ORDER BY distance, email) AS email, min(distance) AS distance, count(*) AS candidates
FROM near GROUP BY customer
