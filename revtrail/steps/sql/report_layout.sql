SELECT cp_id AS "CP_ID", cpe_id AS "CPE_ID", sr_id AS "SR_ID", rev AS "REV", column_name, old_value, new_value,
       user_name AS "user", revtstmp AS "timestamp"
FROM ${protocol_report}
