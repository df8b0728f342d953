-- The observed columns of specimen_type_suggestions.
SELECT * FROM ${current_specimen_types} WHERE row_kind <> 'training'
