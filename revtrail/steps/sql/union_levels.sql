SELECT * EXCLUDE (line_no) FROM ${order_by_level}
