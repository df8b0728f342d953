SELECT a.*, status.value, kind.value AS specimen_type
FROM requirement_aud a
JOIN coded_values status ON status.identifier = a.pathological_status_id
JOIN coded_values kind ON kind.identifier = a.specimen_type_id
