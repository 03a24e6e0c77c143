SELECT
    concat_ws('_', venue_id, court_number, reservation_date) AS daily_court_key,
    venue_id, court_number, reservation_date,
    sum(booked)::BIGINT AS booked_slots,
    sum(free)::BIGINT AS available_slots,
    sum(booked + free)::BIGINT AS total_playable_slots,
    sum(booked * duration_in_mins)::BIGINT AS booked_minutes,
    sum((booked + free) * duration_in_mins)::BIGINT AS available_minutes,
    ((20000 * booked_slots // nullif(total_playable_slots, 0) + 1) // 2 * 0.01)::DECIMAL(23, 2) AS utilization_pct
FROM {{season_slots}}
GROUP BY venue_id, court_number, reservation_date
