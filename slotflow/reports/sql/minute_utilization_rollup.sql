SELECT
    CASE WHEN venue_id IS NULL THEN 'all' WHEN court_number IS NULL THEN 'venue'
        WHEN month IS NULL THEN 'court' ELSE 'court_month' END AS grain,
    venue_id, court_number, month,
    sum(booked * duration_in_mins)::BIGINT AS booked_minutes,
    sum((booked + free) * duration_in_mins)::BIGINT AS available_minutes,
    ((20000 * booked_minutes // nullif(available_minutes, 0) + 1) // 2 * 0.01)::DECIMAL(23, 2) AS utilization_pct
FROM (SELECT *, date_trunc('month', reservation_date)::DATE AS month FROM {{season_slots}})
GROUP BY ROLLUP (venue_id, court_number, month)
HAVING count(*) > 0
