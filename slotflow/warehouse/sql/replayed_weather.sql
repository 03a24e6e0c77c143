WITH june AS (
    WITH weather_data AS (FROM main.weather_data WHERE loaded_at < '2023-06-16')
    FROM {{fct_weather}} WHERE datetime IS NOT NULL
), august AS (
    WITH weather_data AS (FROM main.weather_data WHERE loaded_at < '2023-08-16')
    FROM june
    UNION ALL
    FROM {{fct_weather}} AS w
    WHERE datetime > (SELECT coalesce(max(datetime), '-infinity') FROM june WHERE venue_id = w.venue_id)
)
FROM august
UNION ALL
FROM {{fct_weather}} AS w
WHERE datetime > (SELECT coalesce(max(datetime), '-infinity') FROM august WHERE venue_id = w.venue_id)
