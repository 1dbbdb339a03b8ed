SELECT file_id, column_no, data_type FROM file_profiles
