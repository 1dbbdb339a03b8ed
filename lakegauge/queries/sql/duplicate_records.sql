WITH records AS (
    SELECT schema_name, table_name, file_id, row_no, list(value ORDER BY column_no) AS content
    FROM landed_rows
    JOIN landed_files USING (file_id)
    LEFT JOIN table_cells USING (file_id, row_no, schema_name, table_name)
    GROUP BY ALL
), equal_records AS (
    SELECT schema_name, table_name, content, count(*) AS copies, count(DISTINCT file_id) AS files
    FROM records GROUP BY ALL
)
SELECT schema_name, table_name, coalesce(sum(copies), 0)::BIGINT AS record_count,
       count(copies) AS distinct_records, count(*) FILTER (copies > 1) AS repeated_groups,
       count(*) FILTER (files > 1) AS cross_file_groups, coalesce(max(copies), 0) AS largest_group
FROM (SELECT DISTINCT schema_name, table_name FROM landed_files)
LEFT JOIN equal_records USING (schema_name, table_name)
GROUP BY ALL
