WITH types AS (SELECT schema_name, table_name, column_name, data_type FROM table_profiles)
SELECT schema_name, first_table, second_table, column1, column2, data_type, n1, n2, m, m2,
       forward_matching, reverse_matching, reverse_containment
FROM comparisons
JOIN types a (schema_name, first_table, column1) USING (schema_name, first_table, column1)
JOIN types b (schema_name, second_table, column2)
    USING (schema_name, second_table, column2, data_type)
WHERE first_table < second_table
