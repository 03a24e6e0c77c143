SELECT
    date_key AS month_end,
    CASE WHEN due_date IS NULL THEN 'no due date'
        WHEN date_key - due_date > 90 THEN 'over 90' WHEN date_key - due_date > 60 THEN '61-90'
        WHEN date_key - due_date > 30 THEN '31-60' WHEN date_key > due_date THEN '1-30'
        ELSE 'not due' END AS bucket,
    count(*) AS invoice_count, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS open_amount
FROM {{dim_calendar}}
JOIN invoices ON invoice_date <= date_key
WHERE date_key = last_day(date_key) AND coalesce(paid_date > date_key, status IS DISTINCT FROM 'Paid')
GROUP BY ALL
