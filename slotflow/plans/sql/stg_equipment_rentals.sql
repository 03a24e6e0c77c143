SELECT
    f[1] AS rental_id, f[2] AS member_id, f[3] AS product_id, f[4]::DATE AS rental_date, f[5]::DATE AS return_date,
    f[6]::DECIMAL(6, 2) AS rental_fee, f[7]::DECIMAL(6, 2) AS late_fee, f[8]::BOOLEAN AS was_returned
FROM {{dump_records}}
WHERE source_name = 'equipment_rentals'
