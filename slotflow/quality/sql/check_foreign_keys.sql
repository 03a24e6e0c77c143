SELECT *
FROM (
    SELECT 'fct_lessons.coach_id' AS target, lesson_id AS row_key, coach_id AS missing_value
    FROM lessons ANTI JOIN coaches USING (coach_id)
    UNION ALL SELECT 'fct_tournament_entries.tournament_id', entry_id, tournament_id
    FROM {{stg_tournament_entries}} ANTI JOIN tournaments USING (tournament_id)
    UNION ALL SELECT 'fct_matches.tournament_id', match_id, tournament_id
    FROM tournament_matches ANTI JOIN tournaments USING (tournament_id)
    UNION ALL SELECT 'fct_invoice_line_items.invoice_id', line_item_id, invoice_id
    FROM invoice_line_items ANTI JOIN invoices USING (invoice_id)
    UNION ALL SELECT 'fct_sales_transactions.product_id', transaction_id, product_id
    FROM sales_transactions ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'fct_equipment_rentals.product_id', rental_id, product_id
    FROM {{stg_equipment_rentals}} ANTI JOIN products USING (product_id)
)
WHERE missing_value IS NOT NULL
