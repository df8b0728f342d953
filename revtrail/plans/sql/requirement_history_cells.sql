-- One row per requirement history row, column and way of comparing, beside the value that it is compared with.
-- The report by parent does not compare the live name.
WITH cells AS (
    SELECT cpid AS cp_id, cpeid AS cpe_id, identifier AS sr_id, nullif(sr_name, '') AS sr_name,
           rev, user_name, revtstmp, unnest(range(1, 27)) AS place,
           unnest(['IDENTIFIER', 'REV', 'REVTYPE', 'COLLECTION_PROTOCOL_EVENT_ID', 'PARENT_SPECIMEN_ID',
                   'SPEC_REQ_LABEL', 'PATHOLOGICAL_STATUS_ID', 'SPECIMEN_TYPE_ID', 'QUANTITY', 'STORAGE_TYPE',
                   'LEAD_TIME', 'PRINT_LABEL', 'ACTIVITY_STATUS', 'NOTES', 'SPEC_REQ_LABEL_MOD',
                   'SPECIMEN_TYPE_ID_MOD', 'QUANTITY_MOD', 'STORAGE_TYPE_MOD', 'user_id', 'revtstmp', 'sr_name',
                   'cpeid', 'cpid', 'User', 'value', 'specimen_type']) AS column_name,
           nullif(unnest(list_value(UNPACK(CAST(COLUMNS(*) AS VARCHAR)))), '') AS new_value
    FROM (SELECT DISTINCT * FROM ${joined_requirement_rows})
), grouped AS (
    SELECT cells.*, unnest(['protocol', 'parent', 'entity']) AS grouped_by,
           unnest([cp_id, q.parent_specimen_id, sr_id]) AS group_id
    FROM cells JOIN requirements q ON q.identifier = cells.sr_id
)
SELECT *, lag(new_value) OVER sequence AS old_value, row_number() OVER sequence AS row_no
FROM grouped
WHERE group_id IS NOT NULL AND NOT (grouped_by = 'parent' AND column_name = 'sr_name')
WINDOW sequence AS (PARTITION BY grouped_by, group_id, place ORDER BY revtstmp NULLS LAST, rev, sr_id)
