SELECT drop_id, file_name, line_no, line, reason FROM parsed WHERE reason IS NOT NULL
