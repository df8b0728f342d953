SELECT DISTINCT cpe_id, rev, revtype, event_point, activity_status, cpid AS cp_id, short_title AS cp_short_title,
       collection_point_label, user_name, revtstmp
FROM ${joined_event_rows}
