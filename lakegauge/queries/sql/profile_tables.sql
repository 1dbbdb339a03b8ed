SELECT schema_name, table_name, column_name, column_no, record_count, file_count,
       data_type, distinct_row_count, null_row_count, all_numeric, all_alphabet, primary_key,
       is_date_column, is_length_uniform, type_length
FROM table_profiles JOIN table_columns USING (schema_name, table_name, column_name, column_no)
