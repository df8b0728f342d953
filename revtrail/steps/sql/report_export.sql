SELECT * FROM ${protocol_report}
