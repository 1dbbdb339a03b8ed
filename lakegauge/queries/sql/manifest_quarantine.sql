WITH faults AS (
    SELECT file_id, row_no, schema_name, table_name, column_no, column_name,
           bool_or(bad_type) AS bad_type, bool_or(bad_length) AS bad_length
    FROM checked_cells WHERE bad_type OR bad_length GROUP BY ALL
)
SELECT file_id, row_no, schema_name, table_name,
       coalesce(list(column_name ORDER BY column_no) FILTER (bad_type), []) AS bad_type_columns,
       coalesce(list(column_name ORDER BY column_no) FILTER (bad_length), []) AS bad_length_columns
FROM faults
GROUP BY ALL
