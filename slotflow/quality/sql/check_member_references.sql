SELECT *
FROM (
    SELECT 'fct_lessons.member_id' AS target, lesson_id AS row_key, member_id AS missing_value FROM lessons
    UNION ALL SELECT 'fct_tournament_entries.member_id', entry_id, member_id FROM {{stg_tournament_entries}}
    UNION ALL SELECT 'fct_invoices.member_id', invoice_id, member_id FROM invoices
    UNION ALL SELECT 'fct_invoice_line_items.member_id', line_item_id, member_id FROM {{fct_invoice_line_items}}
    UNION ALL SELECT 'fct_sales_transactions.member_id', transaction_id, member_id FROM sales_transactions
    UNION ALL SELECT 'fct_equipment_rentals.member_id', rental_id, member_id FROM {{stg_equipment_rentals}}
    UNION ALL SELECT 'fct_matches.player1_member_id', match_id, player1_member_id FROM tournament_matches
    UNION ALL SELECT 'fct_matches.player2_member_id', match_id, player2_member_id FROM tournament_matches
    UNION ALL SELECT 'fct_matches.winner_member_id', match_id, winner_member_id FROM tournament_matches
)
ANTI JOIN club_members ON missing_value = clublidnummer::VARCHAR
WHERE missing_value IS NOT NULL
