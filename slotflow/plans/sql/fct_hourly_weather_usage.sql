SELECT
    venue_id, reservation_date, start_hour, court_number, booked_slots, available_slots, utilization_pct,
    temperature, precipitation, wind_speed, ideal_weather
FROM {{hourly_court_utilization}}
LEFT JOIN {{hourly_weather}} USING (venue_id, reservation_date, start_hour)
