WITH keyed(table_name, key) AS (
    SELECT 'dim_calendar', date_key::VARCHAR FROM {{dim_calendar}}
    UNION ALL SELECT 'dim_members', member_id::VARCHAR FROM {{dim_members}}
    UNION ALL SELECT 'dim_coaches', coach_id FROM {{dim_coaches}}
    UNION ALL SELECT 'dim_tournaments', tournament_id FROM {{dim_tournaments}}
    UNION ALL SELECT 'dim_products', product_id FROM {{dim_products}}
    UNION ALL SELECT 'bridge_member_reservations', reservation_id FROM {{bridge_member_reservations}}
    UNION ALL SELECT 'fct_reservations', reservation_id FROM {{fct_reservations}}
    UNION ALL SELECT 'fct_court_usage', slot_key FROM {{fct_court_usage}}
    UNION ALL SELECT 'fct_daily_court_stats', daily_court_key FROM {{fct_daily_court_stats}}
    UNION ALL SELECT 'fct_weather', venue_id || ' ' || datetime FROM {{fct_weather}}
    UNION ALL SELECT 'fct_hourly_weather_usage',
        venue_id || ' ' || reservation_date || ' ' || start_hour || ' ' || court_number
    FROM {{fct_hourly_weather_usage}}
    UNION ALL SELECT 'fct_reservation_events', reservation_id FROM {{fct_reservation_events}}
    UNION ALL SELECT 'fct_lessons', lesson_id FROM {{fct_lessons}}
    UNION ALL SELECT 'fct_tournament_entries', entry_id FROM {{fct_tournament_entries}}
    UNION ALL SELECT 'fct_matches', match_id FROM {{fct_matches}}
    UNION ALL SELECT 'fct_invoices', invoice_id FROM {{fct_invoices}}
    UNION ALL SELECT 'fct_invoice_line_items', line_item_id FROM {{fct_invoice_line_items}}
    UNION ALL SELECT 'fct_sales_transactions', transaction_id FROM {{fct_sales_transactions}}
    UNION ALL SELECT 'fct_equipment_rentals', rental_id FROM {{fct_equipment_rentals}}
)
SELECT
    table_name, count(*) AS row_count, count(*) - count(key) AS null_keys,
    count(DISTINCT key) FILTER (copies > 1) AS repeated_keys
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, key) AS copies FROM keyed)
GROUP BY table_name
