SELECT * EXCLUDE (loaded_at) FROM invoices
