SELECT DISTINCT rev, revtstmp FROM ${protocol_history_rows}
