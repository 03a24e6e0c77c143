SELECT
    venue_id, court_number, reservation_date, start_time, end_time, duration_in_mins,
    CASE WHEN reservation_id IS NOT NULL THEN 'booking'
        WHEN start_time = '08:00:00' AND end_time = '23:00:00' THEN 'empty day'
        WHEN start_time = '08:00:00' OR end_time = '23:00:00' THEN 'edge gap'
        ELSE 'gap' END AS kind
FROM {{fct_court_usage}}
WHERE start_time >= '08:00:00' AND start_time < '23:00:00'
