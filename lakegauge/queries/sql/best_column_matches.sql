SELECT schema_name, first_table AS table_name, column1 AS column_name,
       (row_number() OVER (
           PARTITION BY schema_name, first_table, column1
           ORDER BY jaccard DESC, shared_values DESC, second_table, column2
       ))::INT AS match_rank,
       second_table AS match_table, column2 AS match_column, shared_values, jaccard
FROM comparisons
WHERE m > 0
QUALIFY match_rank <= 3
