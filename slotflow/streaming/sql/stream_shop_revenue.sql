SELECT
    date_trunc('week', transaction_date)::DATE AS week_start, product_category,
    count(*) AS sale_count, coalesce(sum(net_amount), 0)::DECIMAL(20, 2) AS revenue
FROM {{fct_sales_transactions}}
WHERE transaction_date IS NOT NULL
GROUP BY ALL
