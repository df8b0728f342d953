WITH shown AS (
    SELECT *, column_name IN ('PRINCIPAL_INVESTIGATOR_ID', 'ENROLLMENT', 'CONSENT_WAIVED', 'user_id') AS is_number,
           MAP {'0': 'False', '1': 'True'} AS flags
    FROM ${protocol_history_cells}
    WHERE old_value IS DISTINCT FROM new_value
      AND (row_no > 1 OR (row_count = 1 AND column_name NOT IN ('IDENTIFIER', 'user_id')))
      AND NOT regexp_matches(column_name, 'mod|rev', 'i')
)
SELECT identifier AS cp_id, NULL::BIGINT AS cpe_id, NULL::BIGINT AS sr_id, rev, column_name,
       coalesce(CASE WHEN is_number THEN flags[old_value] END, old_value) AS old_value,
       coalesce(CASE WHEN is_number THEN flags[new_value] END, new_value) AS new_value,
       user_name, revtstmp
FROM shown
