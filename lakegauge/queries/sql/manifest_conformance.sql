SELECT line_no, schema_name, table_name, column_name, count(value) AS present_rows,
       count(*) FILTER (bad_type) AS type_violations,
       count(*) FILTER (bad_length) AS length_violations,
       coalesce(max(length(value)), 0)::INT AS longest,
       count(*) FILTER (bad_type OR bad_length) = 0 AS conforms
FROM manifest_lines
JOIN table_columns USING (schema_name, table_name, column_name)
LEFT JOIN checked_cells USING (line_no, schema_name, table_name, column_name)
GROUP BY ALL
