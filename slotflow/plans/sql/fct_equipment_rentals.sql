SELECT
    rental_id, member_id, gender, age_group, city, product_id, product_name, category AS product_category,
    rental_date, return_date, (return_date - rental_date)::INT AS rental_duration_days,
    rental.rental_fee, late_fee, (rental.rental_fee + late_fee)::DECIMAL(7, 2) AS total_fee, was_returned
FROM {{stg_equipment_rentals}} AS rental
LEFT JOIN {{dim_products}} USING (product_id)
LEFT JOIN {{member_profiles}} USING (member_id)
