WITH declared AS (
    SELECT schema_name, table_name, column_name, count(*) AS lines
    FROM manifest_lines
    WHERE schema_name <> '' AND table_name <> '' AND column_name <> ''
        AND schema_name IN (SELECT schema_name FROM landed_files)
    GROUP BY ALL
)
SELECT schema_name, table_name, column_name,
       CASE WHEN lines > 0 AND file_count > 0 THEN 'matched'
            WHEN lines > 0 THEN if(files > 0, 'missing_column', 'missing_table')
            WHEN count(lines) OVER (PARTITION BY schema_name, table_name) > 0
                THEN 'undeclared_column'
            ELSE 'undeclared_table' END AS status,
       coalesce(lines, 0) AS declared_lines, coalesce(file_count, 0) AS files_with_column,
       coalesce(files, 0) AS table_files
FROM declared
FULL JOIN table_columns USING (schema_name, table_name, column_name)
LEFT JOIN (SELECT schema_name, table_name, count(*) AS files FROM landed_files GROUP BY ALL)
    USING (schema_name, table_name)
