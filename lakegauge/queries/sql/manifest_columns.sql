SELECT line_no, file_id, schema_name, table_name, column_name, column_no,
       (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1)::INT AS entry_no,
       file_name = max(file_name) OVER (PARTITION BY schema_name, table_name) AS is_last
FROM manifest_lines JOIN file_columns USING (schema_name, table_name, column_name)
