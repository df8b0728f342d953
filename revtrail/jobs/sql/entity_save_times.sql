-- What approx_distinct_edited counts.
SELECT entity_type, revtstmp, identifier FROM ${audit_snapshots} JOIN revisions USING (rev) WHERE revtstmp IS NOT NULL
