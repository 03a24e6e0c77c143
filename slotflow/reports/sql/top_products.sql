WITH months AS (
    SELECT
        date_trunc('month', transaction_date)::DATE AS month, product_category, product_id, product_name,
        count(*) AS sale_count, sum(net_amount)::DECIMAL(20, 2) AS revenue
    FROM {{fct_sales_transactions}}
    WHERE transaction_date IS NOT NULL AND product_id IS NOT NULL AND net_amount IS NOT NULL
    GROUP BY ALL
)
SELECT
    month, product_category,
    row_number() OVER (PARTITION BY month, product_category ORDER BY revenue DESC, product_id)::INT AS place,
    product_id, product_name, sale_count, revenue
FROM months
QUALIFY place <= 3
