SELECT venue_id, court_number, reservation_date, sum(duration_in_mins)::BIGINT AS total_duration_in_mins
FROM {{fct_court_usage}}
GROUP BY ALL
HAVING total_duration_in_mins <> 1440
