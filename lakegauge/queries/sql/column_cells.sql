SELECT file_id, row_no, schema_name, table_name, column_no, column_name, value AS cell_value
FROM file_cells
