SELECT employee_code, file_id, row_no, schema_name, table_name, hops
FROM former_employee_records JOIN landed_files USING (file_id)
