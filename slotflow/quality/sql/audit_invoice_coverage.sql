SELECT
    invoice_id, count(line_item_id) AS line_count, coalesce(sum(line_amount), 0)::DECIMAL(20, 2) AS lines_total,
    total_amount,
    CASE WHEN line_count = 0 THEN 'no lines'
        WHEN coalesce(max(line_amount), 0) <= 0 THEN 'no charge'
        WHEN total_amount IS DISTINCT FROM lines_total THEN 'total differs'
    END AS rule_broken
FROM invoices
LEFT JOIN invoice_line_items USING (invoice_id)
GROUP BY invoice_id, total_amount
HAVING rule_broken IS NOT NULL
