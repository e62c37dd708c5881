SELECT key1, key2, last_updated_on, CAST(length(line_text) AS INTEGER) AS chars
FROM plan_notes WHERE length(line_text) > 4000
