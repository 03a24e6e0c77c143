SELECT DISTINCT ON (venue_id, datetime)
    venue_id, datetime, temperature, thermal_sensation, humidity, precipitation, snow, wind_gust, wind_speed,
    solar_energy,
    NOT (temperature < 10 OR temperature > 35 OR precipitation <> 0 OR wind_speed > 20) AS ideal_weather
FROM {{stg_weather}} AS whole_row
ORDER BY whole_row
