SELECT schema_name, table_name, column_name,
       (row_number() OVER (same_column ORDER BY row_count DESC, value))::INT AS value_rank,
       value AS cell_value, row_count, row_count / sum(row_count) OVER same_column AS row_share
FROM value_counts
WINDOW same_column AS (PARTITION BY schema_name, table_name, column_name)
QUALIFY value_rank <= 10
