-- Each live requirement with itself and every live requirement above it, stopping short of any repeat.
WITH RECURSIVE chain AS (
    SELECT identifier, identifier AS ancestor_id, parent_specimen_id AS next_id, 0 AS distance, [identifier] AS seen
    FROM requirements
    UNION ALL
    SELECT chain.identifier, q.identifier, q.parent_specimen_id, distance + 1, list_append(seen, q.identifier)
    FROM chain JOIN requirements q ON q.identifier = chain.next_id
    WHERE NOT list_contains(seen, q.identifier)
)
SELECT identifier, ancestor_id, next_id, distance FROM chain
