SELECT cpid, identifier, rev, revtstmp FROM ${event_history} WHERE row_no > 1
