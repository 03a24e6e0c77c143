SELECT product_id, date_key, count(*) AS units_out, count(*) > stock_quantity AS above_stock
FROM {{stg_equipment_rentals}}
JOIN {{dim_calendar}} ON date_key BETWEEN rental_date AND coalesce(return_date, 'infinity')
LEFT JOIN {{dim_products}} USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id, date_key, stock_quantity
