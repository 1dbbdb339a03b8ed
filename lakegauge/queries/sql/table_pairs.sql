WITH headers AS (
    SELECT schema_name, table_name, list_distinct(list(column_name)) AS names
    FROM landed_files LEFT JOIN table_columns USING (schema_name, table_name)
    GROUP BY ALL
)
SELECT schema_name, a.table_name AS first_table, b.table_name AS second_table,
       len(a.names) AS first_columns, len(b.names) AS second_columns,
       first_columns * second_columns AS column_pairs,
       len(list_intersect(a.names, b.names)) AS shared_names,
       shared_names / greatest(first_columns + second_columns - shared_names, 1) AS name_similarity
FROM headers a JOIN headers b USING (schema_name)
WHERE a.table_name < b.table_name
