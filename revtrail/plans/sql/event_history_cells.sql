-- One row per event history row, column and way of comparing, beside the value that it is compared with.
WITH cells AS (
    SELECT cpid AS cp_id, nullif(short_title, '') AS cp_short_title, cpe_id,
           nullif(collection_point_label, '') AS collection_point_label, rev, user_name, revtstmp,
           unnest(range(1, 19)) AS place,
           unnest(['short_title', 'cpid', 'collection_point_label', 'cpe_id', 'IDENTIFIER', 'REV', 'REVTYPE',
                   'COLLECTION_PROTOCOL_ID', 'COLLECTION_POINT_LABEL', 'EVENT_POINT', 'TIME_UNIT',
                   'CLINICAL_STATUS_ID', 'IS_OPTIONAL', 'ACTIVITY_STATUS', 'COLLECTION_POINT_LABEL_MOD',
                   'EVENT_POINT_MOD', 'User', 'revtstmp']) AS column_name,
           nullif(unnest(list_value(UNPACK(CAST(COLUMNS(*) AS VARCHAR)))), '') AS new_value
    FROM (SELECT DISTINCT * FROM ${joined_event_rows})
), grouped AS (
    SELECT *, unnest(['protocol', 'entity']) AS grouped_by, unnest([cp_id, cpe_id]) AS group_id FROM cells
)
SELECT *, lag(new_value) OVER sequence AS old_value, lag(cpe_id) OVER sequence AS previous_id,
       lag(rev) OVER sequence AS previous_rev, row_number() OVER sequence AS row_no
FROM grouped
WINDOW sequence AS (PARTITION BY grouped_by, group_id, place ORDER BY revtstmp NULLS LAST, rev, cpe_id)
