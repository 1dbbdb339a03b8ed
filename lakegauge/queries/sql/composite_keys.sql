WITH pair_counts AS (
    SELECT schema_name, table_name, a.column_name AS column1, b.column_name AS column2,
           count(*) AS record_count, count(DISTINCT [a.value, b.value]) AS distinct_pairs,
           count(DISTINCT [a.value]) AS distinct1, count(DISTINCT [b.value]) AS distinct2
    FROM table_cells a JOIN table_cells b USING (schema_name, table_name, file_id, row_no)
    WHERE a.column_name < b.column_name
    GROUP BY ALL
)
SELECT * EXCLUDE (distinct_pairs) FROM pair_counts
WHERE distinct_pairs = record_count AND greatest(distinct1, distinct2) < record_count
