SELECT * FROM ${joined_event_rows}
