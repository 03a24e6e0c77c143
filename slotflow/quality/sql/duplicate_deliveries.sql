SELECT
    file_path, source_name,
    first(file_path) OVER (PARTITION BY source_name, venue_id, content ORDER BY loaded_at, file_path) AS first_path
FROM export_files
WHERE octet_length(content) > 0
QUALIFY file_path <> first_path
