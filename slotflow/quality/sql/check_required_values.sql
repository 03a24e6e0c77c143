WITH reservations AS (FROM {{fct_reservations}})
SELECT 'fct_weather.datetime' AS target, venue_id::VARCHAR AS row_key FROM {{fct_weather}} WHERE datetime IS NULL
UNION ALL SELECT 'fct_reservations.reservation_id', reservation_id FROM reservations WHERE reservation_id IS NULL
UNION ALL SELECT 'fct_reservations.start_time', reservation_id FROM reservations WHERE start_time IS NULL
UNION ALL SELECT 'fct_reservations.end_time', reservation_id FROM reservations WHERE end_time IS NULL
UNION ALL SELECT 'fct_lessons.lesson_date', lesson_id FROM lessons WHERE lesson_date IS NULL
UNION ALL SELECT 'fct_invoices.total_amount', invoice_id FROM invoices WHERE total_amount IS NULL
UNION ALL SELECT 'fct_sales_transactions.product_id', transaction_id FROM sales_transactions WHERE product_id IS NULL
