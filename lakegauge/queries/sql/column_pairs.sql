SELECT schema_name, a.table_name AS first_table, b.table_name AS second_table,
       a.column_name AS column1, b.column_name AS column2,
       row_number() OVER (
           ORDER BY schema_name, a.table_name, b.table_name, a.column_no, b.column_no
       ) AS comparison_count
FROM table_columns a JOIN table_columns b USING (schema_name)
WHERE a.table_name < b.table_name
