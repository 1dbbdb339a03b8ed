SELECT file_id, column_no, all_numeric, all_alphabet, is_length_uniform, type_length
FROM file_profiles
