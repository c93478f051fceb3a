WITH latest AS (SELECT customer, last(score ORDER BY risk_time, score) AS score FROM readings GROUP BY customer)
SELECT customer, birthYear, score, count(*) OVER (PARTITION BY birthYear) AS peers,
       cume_dist() OVER (PARTITION BY birthYear ORDER BY score) AS peer_share
FROM latest JOIN last_records ON customer = email
