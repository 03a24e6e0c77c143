WITH tests AS (
    SELECT 'check_required_values' AS check_name, 'error' AS severity, unnest([
        'fct_weather.datetime', 'fct_reservations.reservation_id', 'fct_reservations.start_time',
        'fct_reservations.end_time', 'fct_lessons.lesson_date', 'fct_invoices.total_amount',
        'fct_sales_transactions.product_id'
    ]) AS target
    UNION ALL SELECT 'check_unique_keys', 'error', unnest([
        'club_members.clublidnummer', 'coaches.coach_id', 'tournaments.tournament_id', 'products.product_id',
        'lessons.lesson_id', 'tournament_matches.match_id', 'invoices.invoice_id',
        'invoice_line_items.line_item_id', 'sales_transactions.transaction_id'
    ])
    UNION ALL SELECT 'check_foreign_keys', 'error', unnest([
        'fct_lessons.coach_id', 'fct_tournament_entries.tournament_id', 'fct_matches.tournament_id',
        'fct_invoice_line_items.invoice_id', 'fct_sales_transactions.product_id', 'fct_equipment_rentals.product_id'
    ])
    UNION ALL SELECT 'check_member_references', 'warn', unnest([
        'fct_lessons.member_id', 'fct_tournament_entries.member_id', 'fct_invoices.member_id',
        'fct_invoice_line_items.member_id'
    ])
    UNION ALL SELECT 'check_member_references', 'error', unnest([
        'fct_sales_transactions.member_id', 'fct_equipment_rentals.member_id', 'fct_matches.player1_member_id',
        'fct_matches.player2_member_id', 'fct_matches.winner_member_id'
    ])
    UNION ALL SELECT unnest([
        'check_duplicate_bookings', 'check_court_range', 'check_day_totals', 'check_court_coverage',
        'check_future_reservations', 'check_weather_duplicates'
    ]), 'error', ''
), failing AS (
    SELECT 'check_required_values' AS check_name, target FROM {{check_required_values}}
    UNION ALL SELECT 'check_unique_keys', target FROM {{check_unique_keys}} WHERE target <> 'club_members.clublidnummer'
    UNION ALL SELECT 'check_unique_keys', 'club_members.clublidnummer' FROM club_members
        GROUP BY clublidnummer, loaded_at HAVING count(clublidnummer) > 1
    UNION ALL SELECT 'check_foreign_keys', target FROM {{check_foreign_keys}}
    UNION ALL SELECT 'check_member_references', target FROM {{check_member_references}}
    UNION ALL SELECT 'check_duplicate_bookings', '' FROM {{check_duplicate_bookings}}
    UNION ALL SELECT 'check_court_range', '' FROM {{check_court_range}}
    UNION ALL SELECT 'check_day_totals', '' FROM {{check_day_totals}}
    UNION ALL SELECT 'check_court_coverage', '' FROM {{check_court_coverage}}
    UNION ALL SELECT 'check_future_reservations', '' FROM {{check_future_reservations}}
    UNION ALL SELECT 'check_weather_duplicates', '' FROM {{check_weather_duplicates}}
)
SELECT
    check_name, target, severity, count(failing.target) AS failures,
    CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM tests
LEFT JOIN failing USING (check_name, target)
GROUP BY check_name, target, severity
