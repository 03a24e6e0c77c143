SELECT
    invoice_id, member_id, gender, age_group, city, current_type_of_membership, invoice_date, due_date, paid_date,
    (paid_date - invoice_date)::INT AS days_to_pay, total_amount, status,
    status = 'Paid' AS is_paid, status = 'Overdue' AS is_overdue, payment_method
FROM invoices
LEFT JOIN {{member_profiles}} USING (member_id)
