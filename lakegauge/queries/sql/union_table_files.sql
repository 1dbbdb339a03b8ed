SELECT file_id, row_no, schema_name, table_name,
       coalesce(list(value ORDER BY column_no) FILTER (column_no IS NOT NULL), []) AS aligned_values
FROM landed_rows
JOIN landed_files USING (file_id)
LEFT JOIN table_cells USING (file_id, row_no, schema_name, table_name)
GROUP BY ALL
