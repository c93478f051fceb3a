SELECT CASE WHEN entry_list IS NOT NULL THEN set_name END AS set_name, count(*) AS row_count,
       sum(coalesce(len(entry_list), 0))::BIGINT AS entry_count
FROM changes GROUP BY 1
