SELECT venue_id, court_number, reservation_date, start_time, end_time, duration_in_mins, reservation_id
FROM {{kept_bookings}}
WHERE is_within_hours
