SELECT DISTINCT
    venue_id, court_number,
    count(DISTINCT reservation_date) OVER (PARTITION BY venue_id, court_number) AS court_days,
    count(DISTINCT reservation_date) OVER (PARTITION BY venue_id) AS venue_days
FROM {{fct_court_usage}}
QUALIFY court_days <> venue_days
