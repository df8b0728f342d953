SELECT identifier AS cp_id, * EXCLUDE (identifier, rev, revtype, review_board, user_id, revtstmp)
FROM ${single_revision_rows}
