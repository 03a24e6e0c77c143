SELECT DISTINCT ON (venue_id, reservation_date, start_hour)
    venue_id, datetime::DATE AS reservation_date, hour(datetime)::INT AS start_hour,
    temperature, precipitation, wind_speed, ideal_weather
FROM {{fct_weather}}
ORDER BY datetime
