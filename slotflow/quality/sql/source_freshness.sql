WITH dumps AS (
    FROM {{dump_records}}
), latest AS (
    SELECT 'court_usage' AS source_name, max(try_cast(startdatum AS TIMESTAMP)) AS latest_at, 'warn' AS worst
    FROM court_usage WHERE startdatum SIMILAR TO '\d{4}-\d\d-\d\d'
    UNION ALL SELECT 'club_members', max(current_membership_start_date), 'warn' FROM {{stg_club_members}}
    UNION ALL SELECT 'weather_data', max(datetime), 'warn' FROM {{stg_weather}}
    UNION ALL SELECT 'coaches', max(loaded_at), 'error' FROM coaches
    UNION ALL SELECT 'tournaments', max(loaded_at), 'error' FROM tournaments
    UNION ALL SELECT 'products', max(loaded_at), 'error' FROM products
    UNION ALL SELECT 'lessons', max(loaded_at), 'error' FROM lessons
    UNION ALL SELECT 'tournament_matches', max(loaded_at), 'error' FROM tournament_matches
    UNION ALL SELECT 'invoices', max(loaded_at), 'error' FROM invoices
    UNION ALL SELECT 'invoice_line_items', max(loaded_at), 'error' FROM invoice_line_items
    UNION ALL SELECT 'sales_transactions', max(loaded_at), 'error' FROM sales_transactions
    UNION ALL SELECT name, (SELECT max(f[-1]::TIMESTAMP) FROM dumps WHERE source_name = name), 'error'
    FROM (VALUES ('tournament_entries'), ('equipment_rentals')) AS sources(name)
)
SELECT
    source_name, latest_at,
    date_sub('second', latest_at, TIMESTAMP '2024-01-01') AS age_seconds,
    CASE WHEN age_seconds <= 90 * 86400 THEN 'pass' WHEN age_seconds <= 365 * 86400 THEN 'warn' ELSE worst END AS status
FROM latest
