WITH saved AS (
    SELECT identifier, max(rev) AS last_rev FROM requirement_aud GROUP BY identifier
), changed AS (
    SELECT identifier AS ancestor_id, max(rev) AS change_rev
    FROM ${field_changes}
    WHERE entity_type = 'requirement' AND column_name IN ('specimen_type_id', 'quantity')
    GROUP BY identifier
)
SELECT identifier, last_rev, ancestor_id, distance, change_rev
FROM ${requirement_ancestors} JOIN saved USING (identifier) JOIN changed USING (ancestor_id)
WHERE distance > 0 AND change_rev > last_rev
QUALIFY distance = min(distance) OVER (PARTITION BY identifier)
