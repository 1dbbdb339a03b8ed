SELECT file_id, column_no, distinct_row_count, null_row_count, primary_key FROM file_profiles
