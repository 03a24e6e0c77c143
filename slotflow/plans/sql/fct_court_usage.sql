-- A day is cut wherever something begins or ends, and each piece is then labelled.
WITH booked AS (
    SELECT * FROM {{timeline_bookings}}
), cuts AS (
    SELECT
        venue_id, court_number, reservation_date,
        unnest(['08:00:00', start_time, end_time, '23:00:00']) AS start_time
    FROM booked
    UNION
    SELECT *, unnest(['00:00:00', '08:00:00', '23:00:00', '24:00:00']) FROM {{court_days}}
), pieces AS (
    SELECT *, lead(start_time) OVER (PARTITION BY venue_id, court_number, reservation_date ORDER BY start_time) AS until
    FROM cuts
)
SELECT
    concat_ws('_', venue_id, court_number, reservation_date, start_time) AS slot_key,
    reservation_id, venue_id, court_number, reservation_date, start_time,
    replace(until, '24:00:00', '00:00:00') AS end_time,
    CASE WHEN reservation_id IS NOT NULL THEN reservation_type
        WHEN start_time IN ('00:00:00', '23:00:00') THEN 'Gesloten'
        ELSE 'Beschikbaar' END AS reservation_type,
    CASE WHEN reservation_id IS NOT NULL THEN event_description
        WHEN start_time IN ('00:00:00', '23:00:00') OR (start_time = '08:00:00') <> (until = '23:00:00')
            THEN 'Club niet open'
        ELSE 'Niet geboekt' END AS event_description,
    epoch(until::TIME)::BIGINT // 60 - epoch(start_time::TIME)::BIGINT // 60 AS duration_in_mins,
    reservation_date IN {{winter_break_days}} AS is_winter_break
FROM pieces
LEFT JOIN booked USING (venue_id, court_number, reservation_date, start_time)
WHERE until IS NOT NULL
