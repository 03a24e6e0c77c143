SELECT source_name, [
    nullif(CASE WHEN v LIKE '"%' THEN replace(v[2:-2], '""', '"') ELSE v END, '')
    FOR v IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
] AS f
FROM (
    SELECT source_name, unnest(regexp_extract_all(decode(content), '(?:[^"\r\n]|"[^"]*")+')[2:]) AS line
    FROM export_files
    WHERE source_name IN ('tournament_entries', 'equipment_rentals')
)
