SELECT * FROM ${combined_report} WHERE cp_id = 1
