WITH patterns AS (
    SELECT schema_name, table_name, column_name,
           regexp_replace(regexp_replace(value, '\p{L}+', 'A', 'g'), '[0-9]+', '9', 'g')
               AS value_pattern,
           count(*) AS row_count,
           min(length(value))::INT AS min_length, max(length(value))::INT AS max_length
    FROM file_cells WHERE value IS NOT NULL GROUP BY ALL
)
SELECT schema_name, table_name, column_name,
       (row_number() OVER (
           PARTITION BY schema_name, table_name, column_name ORDER BY row_count DESC, value_pattern
       ))::INT AS pattern_rank,
       value_pattern, row_count, min_length, max_length
FROM patterns
QUALIFY pattern_rank <= 5
