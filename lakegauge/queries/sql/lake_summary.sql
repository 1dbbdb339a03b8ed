SELECT ['table', 'schema', NULL, 'lake'][grouping(schema_name, table_name) + 1] AS grain,
       coalesce(schema_name, '') AS schema_name, coalesce(table_name, '') AS table_name,
       count(*) AS file_count, coalesce(sum(records), 0)::BIGINT AS record_count,
       coalesce(sum(cells), 0)::BIGINT AS cell_count,
       coalesce(sum(cells - filled), 0)::BIGINT AS null_cells,
       sum(cells - filled) / sum(cells) AS null_share, max(landed_at) AS last_landed_at
FROM landed_files
LEFT JOIN (SELECT file_id, count(*) AS records FROM landed_rows GROUP BY ALL) USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS cells, count(value) AS filled FROM file_cells GROUP BY ALL)
    USING (file_id)
GROUP BY ROLLUP (schema_name, table_name)
