SELECT * EXCLUDE (loaded_at) REPLACE (try_cast(quantity AS DECIMAL(6, 0))::INT AS quantity) FROM invoice_line_items
