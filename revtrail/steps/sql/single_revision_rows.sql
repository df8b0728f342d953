SELECT * FROM ${history_export} SEMI JOIN ${new_entities} USING (identifier)
