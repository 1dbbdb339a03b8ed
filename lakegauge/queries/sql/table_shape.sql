SELECT file_id, schema_name, table_name, len(header_names)::INT AS column_count,
       count(row_no) AS record_count,
       count(*) FILTER (len(field_values) < len(header_names)) AS short_records,
       count(*) FILTER (len(field_values) > len(header_names)) AS long_records
FROM landed_files LEFT JOIN landed_rows USING (file_id)
GROUP BY ALL
