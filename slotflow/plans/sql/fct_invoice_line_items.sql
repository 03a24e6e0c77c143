SELECT line_item_id, invoice_id, invoice_date, member_id, category, description, quantity, unit_amount, line_amount
FROM {{stg_invoice_line_items}}
LEFT JOIN invoices USING (invoice_id)
