SELECT
    product_id, name AS product_name, category, brand, unit_price, is_rentable, rental_fee,
    try_cast(stock_quantity AS DECIMAL(9, 0))::INT AS stock_quantity
FROM products
