SELECT 'dim_calendar' AS table_name, count(*) AS row_count FROM {{dim_calendar}}
UNION ALL SELECT 'dim_members', count(*) FROM {{dim_members}}
UNION ALL SELECT 'dim_coaches', count(*) FROM {{dim_coaches}}
UNION ALL SELECT 'dim_tournaments', count(*) FROM {{dim_tournaments}}
UNION ALL SELECT 'dim_products', count(*) FROM {{dim_products}}
UNION ALL SELECT 'bridge_member_reservations', count(*) FROM {{bridge_member_reservations}}
UNION ALL SELECT 'fct_reservations', count(*) FROM {{fct_reservations}}
UNION ALL SELECT 'fct_court_usage', count(*) FROM {{fct_court_usage}}
UNION ALL SELECT 'fct_lessons', count(*) FROM lessons
UNION ALL SELECT 'fct_tournament_entries', count(*) FROM {{stg_tournament_entries}}
UNION ALL SELECT 'fct_matches', count(*) FROM tournament_matches
UNION ALL SELECT 'fct_invoices', count(*) FROM invoices
UNION ALL SELECT 'fct_invoice_line_items', count(*) FROM invoice_line_items
UNION ALL SELECT 'fct_sales_transactions', count(*) FROM sales_transactions
UNION ALL SELECT 'fct_equipment_rentals', count(*) FROM {{stg_equipment_rentals}}
