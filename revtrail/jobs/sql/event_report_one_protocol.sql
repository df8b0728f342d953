SELECT * FROM ${event_report} WHERE cp_id = 1
