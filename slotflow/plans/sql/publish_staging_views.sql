WITH counted(view_name, counts) AS (
    SELECT 'stg_reservations', to_json(v)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM {{stg_reservations}}) v
    UNION ALL SELECT 'stg_club_members', to_json(v)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM {{stg_club_members}}) v
    UNION ALL SELECT 'stg_weather', to_json(v)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM {{stg_weather}}) v
    UNION ALL SELECT 'stg_coaches', to_json(v)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM {{stg_coaches}}) v
    UNION ALL SELECT 'stg_tournaments', to_json(v)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM {{stg_tournaments}}) v
    UNION ALL SELECT 'stg_products', to_json(v)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM {{stg_products}}) v
    UNION ALL SELECT 'stg_lessons', to_json(v)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM {{stg_lessons}}) v
    UNION ALL SELECT 'stg_tournament_entries', to_json(v)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM {{stg_tournament_entries}}) v
    UNION ALL SELECT 'stg_tournament_matches', to_json(v)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM {{stg_tournament_matches}}) v
    UNION ALL SELECT 'stg_invoices', to_json(v)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM {{stg_invoices}}) v
    UNION ALL SELECT 'stg_invoice_line_items', to_json(v)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM {{stg_invoice_line_items}}) v
    UNION ALL SELECT 'stg_sales_transactions', to_json(v)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM {{stg_sales_transactions}}) v
    UNION ALL SELECT 'stg_equipment_rentals', to_json(v)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM {{stg_equipment_rentals}}) v
), columns AS (
    SELECT *, unnest(json_keys(counts)[2:]) AS column_name, (counts ->> 'n')::BIGINT AS row_count FROM counted
)
SELECT view_name, column_name, row_count, row_count - (counts ->> column_name)::BIGINT AS null_count FROM columns
