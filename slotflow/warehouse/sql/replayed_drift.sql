WITH pairs AS (
    SELECT 'fct_weather' AS table_name, datetime AS day, s.venue_id AS stored, r.venue_id AS rebuilt, s IS NOT DISTINCT FROM r AS alike
    FROM {{replayed_weather}} AS s FULL JOIN {{fct_weather}} AS r USING (venue_id, datetime)
    UNION ALL
    SELECT 'fct_daily_court_stats', reservation_date, s.venue_id, r.venue_id, s IS NOT DISTINCT FROM r
    FROM {{replayed_daily_court_stats}} AS s
    FULL JOIN {{fct_daily_court_stats}} AS r USING (daily_court_key, reservation_date)
    UNION ALL
    SELECT 'fct_hourly_weather_usage', reservation_date, s.venue_id, r.venue_id, s IS NOT DISTINCT FROM r
    FROM {{replayed_hourly_weather_usage}} AS s
    FULL JOIN {{fct_hourly_weather_usage}} AS r USING (venue_id, reservation_date, start_hour, court_number)
    UNION ALL
    SELECT 'fct_reservation_events', reservation_date, s.venue_id, r.venue_id, s IS NOT DISTINCT FROM r
    FROM {{replayed_reservation_events}} AS s
    FULL JOIN {{fct_reservation_events}} AS r USING (reservation_id, reservation_date)
)
SELECT
    table_name, date_trunc('month', day)::DATE AS month, count(stored) AS stored_rows, count(rebuilt) AS rebuilt_rows,
    count(stored + rebuilt) FILTER (alike) AS equal_rows, count(stored + rebuilt) - equal_rows AS changed_rows,
    count(*) - count(stored) AS missing_rows, count(*) - count(rebuilt) AS extra_rows,
    count(*) > equal_rows AS refresh_due
FROM pairs
WHERE day IS NOT NULL
GROUP BY table_name, month
