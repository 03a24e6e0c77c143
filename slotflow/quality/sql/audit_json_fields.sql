WITH notes AS (
    SELECT
        file_path,
        try_cast(manifest AS JSON) AS sent,
        CASE WHEN json_type(sent) = 'VARCHAR' THEN try_cast(sent ->> '$' AS JSON) ELSE sent END AS note
    FROM export_files
)
SELECT file_path, CASE
    WHEN json_type(note) IS DISTINCT FROM 'OBJECT' THEN 'not an object'
    WHEN (note ->> '$.sender.system') IS NULL THEN 'no system'
    WHEN coalesce(note ->> '$.channel', '') NOT IN ('sftp', 'upload') THEN 'channel not allowed'
    WHEN json_array_length(note, '$.readers') > 3 THEN 'too many readers'
    WHEN list_unique(json_keys(note)) > 3 THEN 'too many keys'
END AS rule_broken
FROM notes
WHERE rule_broken IS NOT NULL
