WITH RECURSIVE found AS MATERIALIZED (
    SELECT DISTINCT file_id, row_no,
           landed_at > (SELECT max(landed_at) FROM landed_files) - INTERVAL 30 DAY AS is_held
    FROM former_employee_records JOIN landed_files USING (file_id)
), staying AS (
    SELECT file_id, row_no, true AS stays FROM found WHERE is_held
    UNION
    SELECT parent_file, parent_row, true FROM staying JOIN record_links USING (file_id, row_no)
)
SELECT schema_name, table_name, count(row_no) AS record_count,
       count(is_held) FILTER (stays IS NULL) AS erased_records,
       count(*) FILTER (is_held) AS held_records,
       count(*) FILTER (stays AND NOT is_held) AS referenced_records,
       record_count - erased_records AS kept_records
FROM landed_files
LEFT JOIN landed_rows USING (file_id)
LEFT JOIN found USING (file_id, row_no)
LEFT JOIN staying USING (file_id, row_no)
GROUP BY schema_name, table_name
