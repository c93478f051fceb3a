SELECT set_name AS setName, count(*) AS n FROM changes GROUP BY set_name
