SELECT *
FROM ${joined_requirement_rows}
WHERE identifier IN (
    SELECT child.identifier
    FROM requirements child JOIN requirements parent ON parent.identifier = child.parent_specimen_id
    WHERE parent.parent_specimen_id IS NULL
)
