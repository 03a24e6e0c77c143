SELECT
    reservation_id, venue_id, reservation_date,
    reservation_date + start_time::TIME AS reservation_start, reservation_date + end_time::TIME AS reservation_end,
    start_time, end_time, court_number, reservation_type, event_description, duration_in_mins
FROM {{kept_bookings}}
