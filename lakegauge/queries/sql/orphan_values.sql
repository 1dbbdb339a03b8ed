SELECT schema_name, first_table AS child_table, column1 AS child_column,
       second_table AS parent_table, column2 AS parent_column, value AS orphan_value, row_count
FROM comparisons
JOIN value_counts child (schema_name, first_table, column1)
    USING (schema_name, first_table, column1)
ANTI JOIN value_counts parent (schema_name, second_table, column2)
    USING (schema_name, second_table, column2, value)
WHERE second_is_key AND m < n1 AND 10 * m >= 9 * n1 AND 2 * m2 >= n2
