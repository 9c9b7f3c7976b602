-- STANDALONE
SELECT * FROM pos_lines
QUALIFY row_number() OVER (PARTITION BY ticket_id, line_no ORDER BY loaded_at DESC) = 1
