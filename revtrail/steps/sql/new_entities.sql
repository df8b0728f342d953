SELECT identifier FROM ${protocol_history_rows} GROUP BY identifier HAVING count(*) = 1
