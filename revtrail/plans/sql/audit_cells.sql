-- One row per stored audit row and column, with the value as text.
SELECT 'protocol' AS entity_type, snapshot.*, column_name, value
FROM (SELECT struct_pack(identifier, rev, revtype) AS snapshot, CAST(COLUMNS(*) AS VARCHAR) FROM protocol_aud)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (snapshot))))
UNION ALL
SELECT 'event', snapshot.*, column_name, value
FROM (SELECT struct_pack(identifier, rev, revtype) AS snapshot, CAST(COLUMNS(*) AS VARCHAR) FROM event_aud)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (snapshot))))
UNION ALL
SELECT 'requirement', snapshot.*, column_name, value
FROM (SELECT struct_pack(identifier, rev, revtype) AS snapshot, CAST(COLUMNS(*) AS VARCHAR) FROM requirement_aud)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (snapshot))))
