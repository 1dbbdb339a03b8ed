WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY schema_name, table_name, column_name, value) AS in_table,
           count(*) OVER (PARTITION BY file_id, column_name, value) AS in_file
    FROM file_cells
)
SELECT schema_name, table_name, column_name,
       count(DISTINCT file_id) AS file_count, count(*) AS record_count,
       count(DISTINCT [value]) FILTER (in_table > 1) AS colliding_values,
       count(*) FILTER (in_table > 1) AS colliding_rows, max(in_table) = 1 AS still_key
FROM counted
GROUP BY schema_name, table_name, column_name
HAVING file_count > 1 AND max(in_file) = 1
