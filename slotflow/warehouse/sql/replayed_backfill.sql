-- A side holds every row of the four facts: its table, venue, day and key, its values as text, and its part of the total.
WITH stored AS (
    SELECT 'fct_weather' AS table_name, venue_id, datetime::DATE AS date_key, datetime::VARCHAR AS key,
        t::VARCHAR AS content, ideal_weather::BIGINT AS part
    FROM {{replayed_weather}} AS t
    UNION ALL
    SELECT 'fct_daily_court_stats', venue_id, reservation_date, daily_court_key, t::VARCHAR, booked_minutes
    FROM {{replayed_daily_court_stats}} AS t
    UNION ALL
    SELECT 'fct_hourly_weather_usage', venue_id, reservation_date, start_hour || ' ' || court_number, t::VARCHAR, booked_slots
    FROM {{replayed_hourly_weather_usage}} AS t
    UNION ALL
    SELECT 'fct_reservation_events', venue_id, reservation_date, reservation_id, t::VARCHAR, duration_in_mins
    FROM {{replayed_reservation_events}} AS t
), rebuilt AS (
    SELECT 'fct_weather' AS table_name, venue_id, datetime::DATE AS date_key, datetime::VARCHAR AS key,
        t::VARCHAR AS content, ideal_weather::BIGINT AS part
    FROM {{fct_weather}} AS t
    UNION ALL
    SELECT 'fct_daily_court_stats', venue_id, reservation_date, daily_court_key, t::VARCHAR, booked_minutes
    FROM {{fct_daily_court_stats}} AS t
    UNION ALL
    SELECT 'fct_hourly_weather_usage', venue_id, reservation_date, start_hour || ' ' || court_number, t::VARCHAR, booked_slots
    FROM {{fct_hourly_weather_usage}} AS t
    UNION ALL
    SELECT 'fct_reservation_events', venue_id, reservation_date, reservation_id, t::VARCHAR, duration_in_mins
    FROM {{fct_reservation_events}} AS t
), repaired AS (
    FROM stored WHERE date_key NOT BETWEEN '2023-04-10' AND '2023-08-10'
    UNION ALL
    FROM rebuilt WHERE date_key BETWEEN '2023-04-10' AND '2023-08-10'
)
SELECT
    table_name, venue_id, date_key, count(*) - count(stored.content) AS inserted_rows,
    count(*) FILTER (stored.content <> repaired.content) AS updated_rows,
    count(*) - count(repaired.content) AS deleted_rows, count(repaired.content) AS row_count,
    coalesce(sum(repaired.part), 0)::BIGINT AS total
FROM stored FULL JOIN repaired USING (table_name, venue_id, date_key, key)
GROUP BY ALL
