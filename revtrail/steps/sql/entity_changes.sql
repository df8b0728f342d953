SELECT identifier AS cp_id, NULL::BIGINT AS cpe_id, NULL::BIGINT AS sr_id, rev, column_name, old_value, new_value,
       user_name, revtstmp
FROM ${protocol_history_cells}
WHERE row_no > 1 AND old_value IS DISTINCT FROM new_value
