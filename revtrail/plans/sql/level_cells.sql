-- The cells of all three histories as the combined report compares them, within protocols or within entities.
SELECT 1 AS level, 'protocol' AS entity_type, unnest(['protocol', 'entity']) AS grouped_by, identifier AS cp_id, *
FROM ${protocol_history_cells}
UNION ALL BY NAME
SELECT 2 AS level, 'event' AS entity_type, * FROM ${event_history_cells}
UNION ALL BY NAME
SELECT 3 AS level, 'requirement' AS entity_type, * FROM ${requirement_history_cells}
WHERE grouped_by <> 'parent' AND cp_id IS NOT NULL
