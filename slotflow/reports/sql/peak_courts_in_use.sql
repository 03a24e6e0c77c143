WITH minutes AS (
    SELECT venue_id, reservation_date, unnest(range(start_minute, end_minute)) AS minute FROM {{timeline_bookings}}
), counted AS (
    SELECT *, count(*)::INT AS courts FROM minutes GROUP BY ALL
), at_peak AS (
    FROM counted QUALIFY courts = max(courts) OVER (PARTITION BY venue_id, reservation_date)
)
SELECT
    venue_id, reservation_date, courts AS peak_courts,
    (TIME '00:00' + to_minutes(min(minute)))::VARCHAR AS first_peak_time, count(*) AS minutes_at_peak
FROM at_peak
GROUP BY ALL
