SELECT entity_type, identifier, rev, column_name, old_value, new_value,
       list_filter(['mod', 'rev', 'time', 'identifier', 'cpe_id'], lambda term: contains(column_name, term))[1]
           AS matched_term
FROM ${field_changes}
WHERE matched_term IS NOT NULL
