WITH documents AS (
    SELECT 'risk' AS layer, msg_partition, msg_offset, msg_time, doc FROM risk_rows
    UNION SELECT 'envelope', msg_partition, msg_offset, msg_time, doc FROM changes
    UNION SELECT 'member', msg_partition, msg_offset, msg_time, member FROM changes
),
fields AS (
    SELECT layer, msg_time, json_keys(doc) AS names, unnest(names) AS field_name,
           unnest(range(1, len(names) + 1)) AS place, unnest(json_type(doc, '$.*')) AS kind
    FROM documents
)
SELECT layer, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM fields WHERE place = list_position(names, field_name) GROUP BY ALL
