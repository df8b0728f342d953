WITH marks AS (
    SELECT DISTINCT identifier, rev, user_id, revtstmp,
           coalesce(user_id IN (SELECT identifier FROM app_users)
                    AND pathological_status_id IN (SELECT identifier FROM coded_values)
                    AND specimen_type_id IN (SELECT identifier FROM coded_values), false) AS kept
    FROM requirement_aud JOIN revisions USING (rev)
), steps AS (
    SELECT *, new_value IS DISTINCT FROM lag(new_value) OVER trail AS changed
    FROM ${field_cells} JOIN marks USING (identifier, rev)
    WHERE entity_type = 'requirement'
    WINDOW trail AS (PARTITION BY identifier, column_name ORDER BY revtstmp NULLS LAST, rev)
), traced AS (
    SELECT *, last_value(CASE WHEN changed THEN struct_pack(rev, user_id, kept) END IGNORE NULLS) OVER trail AS origin
    FROM steps
    WINDOW trail AS (PARTITION BY identifier, column_name ORDER BY revtstmp NULLS LAST, rev)
)
SELECT identifier, rev AS credited_rev, column_name, user_id AS credited_user_id,
       origin.rev AS true_rev, origin.user_id AS true_user_id
FROM traced
WHERE kept
WINDOW trail AS (PARTITION BY identifier, column_name ORDER BY revtstmp NULLS LAST, rev)
QUALIFY row_number() OVER trail > 1 AND new_value IS DISTINCT FROM lag(new_value) OVER trail AND NOT origin.kept
