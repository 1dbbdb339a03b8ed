WITH sorted_cells AS (
    SELECT *, if(is_number, 'NUMBER', date_form) AS kind FROM file_cells JOIN meanings USING (value)
), nearly AS (
    SELECT schema_name, table_name, column_name, kind AS expected_kind
    FROM sorted_cells JOIN column_totals USING (schema_name, table_name, column_name)
    WHERE kind IS NOT NULL
    GROUP BY schema_name, table_name, column_name, kind, present_rows
    HAVING count(*) < present_rows AND 10 * count(*) >= 9 * present_rows
)
SELECT schema_name, table_name, column_name, value AS bad_value, expected_kind,
       count(*) AS row_count, min(file_name) AS first_file_name,
       first(row_no ORDER BY file_name, row_no) AS first_row_no
FROM sorted_cells JOIN nearly USING (schema_name, table_name, column_name)
WHERE kind IS DISTINCT FROM expected_kind
GROUP BY ALL
