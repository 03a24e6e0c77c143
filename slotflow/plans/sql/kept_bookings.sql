SELECT DISTINCT ON (venue_id, court_number, reservation_date, start_time)
    md5(concat(venue_id, '-', court_number, '-', reservation_date, '-', start_time)) AS reservation_id,
    *,
    epoch(start_time::TIME)::BIGINT // 60 AS start_minute,
    epoch(end_time::TIME)::BIGINT // 60 AS end_minute,
    end_minute - start_minute AS duration_in_mins,
    '08:00:00' <= start_time AND start_time < end_time AND end_time <= '23:00:00' AS is_within_hours
FROM {{stg_reservations}} AS whole_row
ORDER BY whole_row
