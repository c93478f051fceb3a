-- Walks through each member's log, one action after another.
WITH actions AS (
    SELECT set_name, member_text, msg_time, msg_partition, msg_offset, entry_index,
           CASE WHEN (doc->>'existType') = 'NX' THEN 'if_absent'
                WHEN (doc->'incr')::VARCHAR = 'true' THEN 'add'
                ELSE 'put' END AS kind,
           CASE WHEN regexp_full_match(entry_score, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN entry_score::DOUBLE ELSE 0 END AS amount
    FROM entries
    UNION ALL BY NAME
    SELECT *, 'remove' AS kind FROM removals
),
logs AS (
    SELECT set_name, member_text,
           list({'kind': kind, 'amount': amount}
                ORDER BY msg_time, msg_partition, msg_offset, entry_index NULLS LAST) AS log
    FROM actions WHERE set_name IS NOT NULL AND member_text IS NOT NULL GROUP BY set_name, member_text
),
replayed AS (
    SELECT set_name, member_text,
           list_reduce(log, lambda state, action: {'kind': 'state', 'amount': CASE action.kind
               WHEN 'put' THEN action.amount
               WHEN 'add' THEN coalesce(state.amount, 0) + action.amount
               WHEN 'if_absent' THEN coalesce(state.amount, action.amount) END}).amount AS set_score
    FROM logs
)
SELECT * FROM replayed WHERE set_score IS NOT NULL
