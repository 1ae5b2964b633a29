SELECT drop_id, file_name, header, missing, (len(missing) = 0 AND has_lines) AS ok FROM checked
