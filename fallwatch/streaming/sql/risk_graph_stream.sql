SELECT birthYear, count(*) AS points, avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM pairs WHERE isfinite(score) GROUP BY birthYear
