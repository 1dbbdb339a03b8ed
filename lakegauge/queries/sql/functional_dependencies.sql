WITH pair_counts AS (
    SELECT schema_name, table_name, a.column_name AS determinant, b.column_name AS dependent,
           count(DISTINCT [a.value, b.value]) AS distinct_pairs,
           count(DISTINCT [a.value]) AS determinant_values,
           count(DISTINCT [b.value]) AS dependent_values
    FROM table_cells a JOIN table_cells b USING (schema_name, table_name, file_id, row_no)
    WHERE a.column_name <> b.column_name
    GROUP BY ALL
)
-- A column has some value in two different records unless it determines every other column.
SELECT * EXCLUDE (distinct_pairs) FROM pair_counts
QUALIFY distinct_pairs = determinant_values AND dependent_values > 1
    AND max(distinct_pairs) OVER (PARTITION BY schema_name, table_name, determinant)
        > determinant_values
