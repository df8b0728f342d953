-- Each field of each requirement snapshot that has a time, beside its previous value in clock order.
SELECT *, lag(new_value) OVER trail AS old_value, lag(rev) OVER trail AS previous_rev,
       lag(revtype) OVER trail AS previous_revtype
FROM ${field_cells} JOIN revisions USING (rev)
WHERE entity_type = 'requirement' AND revtstmp IS NOT NULL
WINDOW trail AS (PARTITION BY identifier, column_name ORDER BY revtstmp, rev)
