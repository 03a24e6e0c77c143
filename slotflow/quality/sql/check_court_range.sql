SELECT venue_id, court_number, reservation_date, start_time
FROM {{stg_reservations}}
WHERE court_number NOT IN (1, 2, 3, 4, 5)
