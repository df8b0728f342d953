SELECT * FROM ${combined_report} WHERE cpe_id IS NOT NULL AND sr_id IS NOT NULL AND collection_point_label IS NULL
