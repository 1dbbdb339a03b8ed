SELECT file_path, first(file_path) OVER copies AS original_path,
       count(*) OVER (PARTITION BY file_bytes) AS group_size,
       octet_length(file_bytes) AS size_bytes,
       split(file_path, '/')[:-2] = split(original_path, '/')[:-2] AS same_folder
FROM lake_files
WHERE file_bytes <> ''::BLOB
WINDOW copies AS (PARTITION BY file_bytes ORDER BY modified_at, file_path)
QUALIFY file_path <> original_path
