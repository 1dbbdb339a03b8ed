SELECT file_id, schema_name, table_name, file_name,
       count(*) AS declared_lines, count(column_no) AS matched_lines
FROM landed_files
JOIN manifest_lines USING (schema_name, table_name)
LEFT JOIN file_columns USING (file_id, schema_name, table_name, file_name, column_name)
GROUP BY ALL
