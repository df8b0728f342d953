SELECT * FROM ${joined_requirement_rows} WHERE cpid IN (SELECT identifier FROM protocols)
