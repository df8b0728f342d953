-- The combined report's rows, with the title and label that its event rows can lend them.
WITH compared AS (
    SELECT *, max(cp_short_title) OVER (PARTITION BY grouped_by, cp_id) AS lent_title,
           max(collection_point_label) OVER (PARTITION BY grouped_by, cpe_id) AS lent_label
    FROM ${level_cells}
    WHERE row_no > 1
)
SELECT *, row_number() OVER (
           PARTITION BY grouped_by, cp_id ORDER BY level, revtstmp NULLS LAST, rev, coalesce(sr_id, cpe_id), place
       ) AS line_no
FROM compared
WHERE old_value IS DISTINCT FROM new_value AND NOT regexp_matches(column_name, 'mod|rev|time|identifier|cpe_id', 'i')
