-- One row per protocol history row and column, beside that column's value in the protocol's previous row.
WITH cells AS (
    SELECT identifier, rev, user_name, revtstmp, unnest(range(1, 22)) AS place,
           unnest(['IDENTIFIER', 'REV', 'REVTYPE', 'TITLE', 'SHORT_TITLE', 'PRINCIPAL_INVESTIGATOR_ID',
                   'IRB_IDENTIFIER', 'REVIEW_BOARD', 'ENROLLMENT', 'START_DATE', 'END_DATE', 'CONSENT_WAIVED',
                   'ACTIVITY_STATUS', 'DESCRIPTION', 'TITLE_MOD', 'PRINCIPAL_INVESTIGATOR_ID_MOD',
                   'ACTIVITY_STATUS_MOD', 'user_id', 'User', 'revtstmp', 'Principal Investigator']) AS column_name,
           nullif(unnest(list_value(UNPACK(CAST(COLUMNS(*) AS VARCHAR)))), '') AS new_value
    FROM ${protocol_history_rows}
)
SELECT *, lag(new_value) OVER entity AS old_value, row_number() OVER entity AS row_no,
       count(*) OVER (PARTITION BY identifier, place) AS row_count
FROM cells
WINDOW entity AS (PARTITION BY identifier, place ORDER BY revtstmp NULLS LAST, rev)
