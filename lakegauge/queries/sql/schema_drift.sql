WITH headers AS (
    SELECT file_id, list(column_name ORDER BY column_no) AS names FROM file_columns GROUP BY ALL
), neighbours AS (
    SELECT file_id, schema_name, table_name, lag(file_id) OVER landing AS previous_file_id,
           coalesce(names, []) AS later, lag(coalesce(names, [])) OVER landing AS earlier
    FROM landed_files LEFT JOIN headers USING (file_id)
    WINDOW landing AS (PARTITION BY schema_name, table_name ORDER BY landed_at, file_id)
)
SELECT file_id, schema_name, table_name, previous_file_id,
       list_filter(later, lambda name: NOT list_contains(earlier, name)) AS added_columns,
       list_filter(earlier, lambda name: NOT list_contains(later, name)) AS removed_columns,
       list_filter(later, lambda name: list_contains(earlier, name))
           <> list_filter(earlier, lambda name: list_contains(later, name)) AS reordered
FROM neighbours
WHERE later <> earlier
