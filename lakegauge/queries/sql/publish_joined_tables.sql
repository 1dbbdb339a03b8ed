WITH RECURSIVE links AS MATERIALIZED (
    FROM foreign_keys
    QUALIFY row_number() OVER (
        PARTITION BY schema_name, child_table, child_column
        ORDER BY coverage DESC, parent_table, parent_column) = 1
), steps AS MATERIALIZED (
    SELECT child.file_id AS reached_file_id, child.row_no AS reached_row_no, child_column,
           parent.file_id AS next_file_id, parent.row_no AS next_row_no
    FROM links
    JOIN file_cells child USING (schema_name)
    JOIN file_cells parent USING (schema_name, value)
    WHERE child.table_name = child_table AND child.column_name = child_column
      AND parent.table_name = parent_table AND parent.column_name = parent_column
), walks AS (
    SELECT file_id, row_no, schema_name, table_name, []::VARCHAR[] AS route_columns,
           [table_name] AS passed, table_name AS child_table,
           file_id AS reached_file_id, row_no AS reached_row_no
    FROM landed_rows JOIN landed_files USING (file_id)
    UNION ALL
    SELECT file_id, row_no, schema_name, table_name, route_columns || [child_column],
           passed || [parent_table], parent_table, next_file_id, next_row_no
    FROM walks
    JOIN links USING (schema_name, child_table)
    LEFT JOIN steps USING (reached_file_id, reached_row_no, child_column)
    WHERE NOT list_contains(passed, parent_table)
), contents AS (
    SELECT file_id AS reached_file_id, row_no AS reached_row_no,
           list(value ORDER BY column_no) AS reached_values
    FROM table_cells GROUP BY ALL
)
SELECT file_id, row_no,
       (dense_rank() OVER (
           PARTITION BY schema_name, table_name ORDER BY len(route_columns), route_columns
       ))::INT AS route_no,
       schema_name, table_name, route_columns, child_table AS reached_table,
       reached_file_id, reached_row_no, reached_values
FROM walks LEFT JOIN contents USING (reached_file_id, reached_row_no)
WHERE len(route_columns) > 0
