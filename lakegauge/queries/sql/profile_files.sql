SELECT file_id, column_no, schema_name, table_name, column_name,
       (count(*) OVER (PARTITION BY file_id))::INT AS column_count, record_count,
       data_type, distinct_row_count, null_row_count, all_numeric, all_alphabet, primary_key,
       is_date_column, is_length_uniform, type_length
FROM file_profiles
