WITH RECURSIVE hits AS (
    SELECT schema_name, table_name, column_name, count(value) AS present,
           greatest(count_if(regexp_matches(value, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')),
                    count_if(regexp_matches(value, '[0-9]{1,3}(\.[0-9]{1,3}){3}')),
                    count_if(regexp_matches(value, '[0-9]{3}\)?[-. ][0-9]{3}[-. ][0-9]{4}'))) AS most
    FROM file_cells RIGHT JOIN table_columns USING (schema_name, table_name, column_name)
    GROUP BY ALL
), neighbours (schema_name, table_name, column_name, other_table, other_column) AS (
    SELECT schema_name, child_table, child_column, parent_table, parent_column FROM foreign_keys
    UNION
    SELECT schema_name, parent_table, parent_column, child_table, child_column FROM foreign_keys
), masked AS (
    SELECT schema_name, table_name, column_name, true AS is_masked
    FROM hits
    WHERE most > 0 AND 2 * most >= present OR regexp_matches(
        ' ' || lower(regexp_replace(column_name, '[^A-Za-z]+', ' ', 'g')) || ' ',
        ' (first name|last name|birth date|gender|phone|fax|email) ')
    UNION
    SELECT schema_name, other_table, other_column, true
    FROM masked JOIN neighbours USING (schema_name, table_name, column_name)
), published AS (
    SELECT file_id, row_no, count(value) FILTER (is_masked) AS replaced,
           list(if(is_masked, sha256('demo-secret:' || value), value) ORDER BY column_no) AS fields
    FROM file_cells LEFT JOIN masked USING (schema_name, table_name, column_name)
    GROUP BY ALL
)
SELECT file_id, row_no, schema_name, table_name, coalesce(fields, []) AS field_values,
       coalesce(replaced, 0)::INT AS masked_fields
FROM landed_rows JOIN landed_files USING (file_id) LEFT JOIN published USING (file_id, row_no)
