SELECT
    transaction_id, transaction_date, member_id, gender, age_group, city,
    product_id, product_name, category AS product_category, brand AS product_brand,
    quantity, sale.unit_price, discount_pct, (quantity * sale.unit_price)::DECIMAL(14, 2) AS gross_amount,
    total_amount AS net_amount
FROM {{stg_sales_transactions}} AS sale
LEFT JOIN {{dim_products}} USING (product_id)
LEFT JOIN {{member_profiles}} USING (member_id)
