WITH bookings AS (FROM {{kept_bookings}})
SELECT
    reservation_id, venue_id, court_number, reservation_date, start_time, end_time,
    CASE WHEN start_time IS NULL OR end_time IS NULL THEN 'missing time'
        WHEN end_time <= start_time THEN 'end not after start'
        WHEN NOT is_within_hours THEN 'outside hours'
        ELSE 'overlap' END AS reason,
    CASE WHEN is_within_hours THEN (
        SELECT max(a.end_time) FROM bookings AS a
        WHERE a.venue_id = b.venue_id AND a.court_number = b.court_number AND a.reservation_date = b.reservation_date
            AND a.is_within_hours AND a.start_time < b.start_time
    ) END AS blocked_until
FROM bookings AS b
ANTI JOIN {{timeline_bookings}} USING (reservation_id)
