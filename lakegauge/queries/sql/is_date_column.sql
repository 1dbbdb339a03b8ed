SELECT file_id, column_no, is_date_column, date_kind FROM file_profiles
