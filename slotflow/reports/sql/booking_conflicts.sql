WITH bookings AS (FROM {{kept_bookings}} WHERE start_time < end_time)
SELECT
    a.reservation_id AS first_id, b.reservation_id AS second_id, venue_id, court_number, reservation_date,
    least(a.end_minute, b.end_minute) - b.start_minute AS overlap_minutes
FROM bookings AS a
JOIN bookings AS b USING (venue_id, court_number, reservation_date)
WHERE a.start_time < b.start_time AND b.start_time < a.end_time
