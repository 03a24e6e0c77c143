SELECT
    venue_id, court_number, min(reservation_date) AS first_date, max(reservation_date) AS last_date,
    count(*) AS idle_days
FROM (
    SELECT *, row_number() OVER (PARTITION BY venue_id, court_number ORDER BY reservation_date)::INT AS position
    FROM {{unbooked_court_days}}
    WHERE reservation_date NOT IN {{winter_break_days}}
)
GROUP BY venue_id, court_number, reservation_date - position
