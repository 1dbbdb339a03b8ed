SELECT file_id, column_name, schema_name, table_name,
       lag(file_id) OVER landing AS previous_file_id,
       data_type, lag(data_type) OVER landing AS previous_data_type,
       null_row_count / record_count AS null_share,
       lag(null_row_count / record_count) OVER landing AS previous_null_share
FROM file_profiles JOIN landed_files USING (file_id, schema_name, table_name)
WHERE record_count > 0
WINDOW landing AS (PARTITION BY schema_name, table_name, column_name ORDER BY landed_at, file_id)
QUALIFY data_type <> previous_data_type
    OR 4 * abs(null_row_count * lag(record_count) OVER landing
               - lag(null_row_count) OVER landing * record_count)
       >= record_count * lag(record_count) OVER landing
