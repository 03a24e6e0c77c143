-- Every batch of the three runs; of each key, the latest run's row stands.
WITH june AS (
    WITH run AS (SELECT DATE '2023-06-15' AS as_of),
        court_usage AS (FROM main.court_usage WHERE loaded_at < '2023-06-16')
    SELECT *, 1 AS batch FROM {{fct_daily_court_stats}}
), august AS (
    WITH run AS (SELECT DATE '2023-08-15' AS as_of),
        court_usage AS (FROM main.court_usage WHERE loaded_at < '2023-08-16')
    FROM june
    UNION ALL
    SELECT *, 2 FROM {{fct_daily_court_stats}} AS s
    WHERE reservation_date > (
        SELECT coalesce(max(reservation_date) - 30, '-infinity') FROM june WHERE venue_id = s.venue_id
    )
), december AS (
    FROM august
    UNION ALL
    SELECT *, 3 FROM {{fct_daily_court_stats}} AS s
    WHERE reservation_date > (
        SELECT coalesce(max(reservation_date), '-infinity') FROM august WHERE venue_id = s.venue_id
    )
)
SELECT DISTINCT ON (daily_court_key) * EXCLUDE (batch) FROM december ORDER BY batch DESC
