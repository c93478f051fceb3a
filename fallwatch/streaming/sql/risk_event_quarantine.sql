SELECT msg_partition, msg_offset,
       CASE WHEN doc IS NULL THEN 'bad_json' ELSE concat_ws(',',
           CASE WHEN customer IS NULL OR trim(customer, ' ') = '' THEN 'no_customer' END,
           CASE WHEN score IS NULL THEN 'no_score' END,
           CASE WHEN NOT isfinite(score) THEN 'score_not_finite' END,
           CASE WHEN risk_time IS NULL THEN 'bad_date' END) END AS reasons
FROM risk_rows WHERE reasons <> ''
