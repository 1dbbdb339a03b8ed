SELECT file_id, column_no, raw_name, column_name FROM file_columns
