WITH lines AS (
    SELECT 'invoice' AS channel, category, invoice_date AS day, line_amount AS amount FROM {{fct_invoice_line_items}}
    UNION ALL SELECT 'shop', product_category, transaction_date, net_amount FROM {{fct_sales_transactions}}
), months AS (
    SELECT
        channel, category, date_trunc('month', day)::DATE AS month,
        count(*) AS line_count, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM lines
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY channel, category, year(month) ORDER BY month)::DECIMAL(20, 2) AS revenue_ytd
FROM months
