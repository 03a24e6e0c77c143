SELECT target, key_value, count(*) AS row_count
FROM (
    SELECT 'club_members.clublidnummer' AS target, clublidnummer::VARCHAR AS key_value FROM club_members
    UNION ALL SELECT 'coaches.coach_id', coach_id FROM coaches
    UNION ALL SELECT 'tournaments.tournament_id', tournament_id FROM tournaments
    UNION ALL SELECT 'products.product_id', product_id FROM products
    UNION ALL SELECT 'lessons.lesson_id', lesson_id FROM lessons
    UNION ALL SELECT 'tournament_matches.match_id', match_id FROM tournament_matches
    UNION ALL SELECT 'invoices.invoice_id', invoice_id FROM invoices
    UNION ALL SELECT 'invoice_line_items.line_item_id', line_item_id FROM invoice_line_items
    UNION ALL SELECT 'sales_transactions.transaction_id', transaction_id FROM sales_transactions
)
GROUP BY ALL
HAVING count(key_value) > 1
