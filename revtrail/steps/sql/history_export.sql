SELECT * REPLACE (
    nullif(title, '') AS title, nullif(short_title, '') AS short_title, nullif(irb_identifier, '') AS irb_identifier,
    nullif(review_board, '') AS review_board, nullif(activity_status, '') AS activity_status,
    nullif(description, '') AS description
)
FROM ${protocol_history_rows}
