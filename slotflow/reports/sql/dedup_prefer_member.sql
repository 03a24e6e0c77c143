SELECT DISTINCT ON (venue_id, court_number, reservation_date, start_time)
    venue_id, court_number, reservation_date, start_time, end_time, member_id, reservation_type
FROM {{stg_reservations}} AS whole_row
ORDER BY member_id NULLS LAST, whole_row
