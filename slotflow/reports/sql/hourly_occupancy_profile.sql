WITH minutes AS (
    SELECT *, epoch(start_time::TIME)::BIGINT // 60 + unnest(range(duration_in_mins)) AS minute
    FROM {{season_slots}}
    WHERE booked + free = 1
)
SELECT
    venue_id, dayofweek(reservation_date)::INT AS day_of_week, (minute // 60)::INT AS hour_of_day,
    sum(booked)::BIGINT AS booked_minutes, count(*) AS available_minutes,
    ((20000 * booked_minutes // available_minutes + 1) // 2 * 0.01)::DECIMAL(23, 2) AS utilization_pct
FROM minutes
GROUP BY venue_id, day_of_week, hour_of_day
