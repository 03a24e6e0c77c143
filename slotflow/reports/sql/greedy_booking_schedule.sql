WITH RECURSIVE candidates AS (
    FROM {{bookings_within_hours}}
), kept AS (
    SELECT
        venue_id, court_number, reservation_date,
        min(start_time) AS start_time, arg_min(end_time, start_time) AS until
    FROM candidates
    GROUP BY ALL
    UNION ALL
    SELECT venue_id, court_number, reservation_date, min(c.start_time), arg_min(c.end_time, c.start_time)
    FROM kept
    JOIN candidates AS c USING (venue_id, court_number, reservation_date)
    WHERE c.start_time >= until
    GROUP BY ALL
)
SELECT
    reservation_id, venue_id, court_number, reservation_date, start_time, end_time,
    reservation_id NOT IN (SELECT reservation_id FROM {{timeline_bookings}}) AS recovered
FROM candidates
JOIN kept USING (venue_id, court_number, reservation_date, start_time)
