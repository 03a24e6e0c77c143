WITH court_time AS (
    SELECT
        venue_id, reservation_date AS date_key, is_winter_break,
        sum(duration_in_mins) FILTER (reservation_type = 'Gereserveerd') AS booked,
        sum(duration_in_mins) FILTER (reservation_type IN ('Gereserveerd', 'Beschikbaar')) AS available
    FROM {{fct_court_usage}}
    GROUP BY ALL
), play AS (
    SELECT
        venue_id, reservation_date AS date_key, count(*) AS bookings, count(DISTINCT member_id) AS known,
        count(DISTINCT member_id) FILTER (is_club_member) AS of_the_club
    FROM {{fct_reservations}}
    LEFT JOIN {{bridge_member_reservations}} USING (reservation_id)
    LEFT JOIN {{dim_members}} USING (member_id)
    WHERE reservation_type = 'Gereserveerd'
    GROUP BY ALL
), weather AS (
    SELECT venue_id, datetime::DATE AS date_key, count(*) AS readings, count(*) FILTER (ideal_weather) AS ideal
    FROM {{fct_weather}}
    GROUP BY ALL
)
SELECT
    venue_id, date_key, is_winter_break, coalesce(bookings, 0) AS bookings, coalesce(known, 0) AS known_bookers,
    coalesce(of_the_club, 0) AS club_bookers, coalesce(booked, 0)::BIGINT AS booked_minutes,
    coalesce(available, 0)::BIGINT AS available_minutes, coalesce(readings, 0) AS weather_readings,
    coalesce(ideal, 0) AS ideal_readings
FROM (FROM (SELECT DISTINCT venue_id FROM court_time), {{dim_calendar}})
LEFT JOIN court_time USING (venue_id, date_key)
LEFT JOIN play USING (venue_id, date_key)
LEFT JOIN weather USING (venue_id, date_key)
