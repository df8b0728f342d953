SELECT * FROM ${requirement_report} WHERE sr_id IN (SELECT identifier FROM requirements WHERE parent_specimen_id = 3)
