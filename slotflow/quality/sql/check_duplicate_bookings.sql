SELECT venue_id, court_number, reservation_date, start_time, count(*) AS row_count
FROM {{stg_reservations}}
GROUP BY ALL
HAVING row_count > 1
