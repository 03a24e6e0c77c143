SELECT *, unnest((SELECT list(date_key) FROM {{dim_calendar}})) AS reservation_date
FROM (SELECT DISTINCT venue_id, unnest([1, 2, 3, 4, 5]) AS court_number FROM court_usage)
