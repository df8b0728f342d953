WITH edits AS (
    SELECT e.collection_protocol_id AS cp_id, q.identifier AS sr_id, q.spec_req_label AS sr_name,
           count(DISTINCT a.rev) AS edit_count
    FROM requirement_aud a
    JOIN requirements q ON q.identifier = a.identifier
    JOIN protocol_events e ON e.identifier = q.collection_protocol_event_id
    WHERE a.revtype = 1 AND e.collection_protocol_id IS NOT NULL
    GROUP BY ALL
)
SELECT cp_id, (row_number() OVER (PARTITION BY cp_id ORDER BY edit_count DESC, sr_id))::INTEGER AS rank_no,
       sr_id, sr_name, edit_count, edit_count / sum(edit_count) OVER (PARTITION BY cp_id) AS edit_share
FROM edits
QUALIFY rank_no <= 3
