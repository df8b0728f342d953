-- The baseline that specimen_type_suggestions has to beat.
SELECT mode(recorded_type_id) AS type_id FROM ${current_specimen_types} WHERE row_kind = 'training'
