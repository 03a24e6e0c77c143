SELECT
    reservation_id, venue_id, reservation_date, duration_in_mins,
    count(*) AS wet_minutes, max(precipitation) AS max_precipitation
FROM (SELECT *, unnest(range(start_minute, end_minute)) // 60 AS start_hour FROM {{kept_bookings}})
JOIN {{hourly_weather}} USING (venue_id, reservation_date, start_hour)
WHERE reservation_type = 'Gereserveerd' AND precipitation > 2 AND NOT isnan(precipitation)
GROUP BY ALL
