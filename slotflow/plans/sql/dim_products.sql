SELECT DISTINCT ON (product_id) *, category = 'Services' AS is_service, stock_quantity > 0 AS is_in_stock
FROM {{stg_products}} AS whole_row
ORDER BY whole_row
