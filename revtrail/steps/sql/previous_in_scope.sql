SELECT cp_id AS cpid, cpe_id AS identifier, rev, previous_id AS previous_identifier, previous_rev
FROM ${event_history_cells}
WHERE grouped_by = 'protocol' AND place = 1
