WITH candidates AS (SELECT * FROM {{kept_bookings}} WHERE is_within_hours)
SELECT *
FROM candidates AS b
WHERE NOT EXISTS (
    FROM candidates AS a
    WHERE a.venue_id = b.venue_id AND a.court_number = b.court_number AND a.reservation_date = b.reservation_date
        AND a.start_time < b.start_time AND b.start_time < a.end_time
)
