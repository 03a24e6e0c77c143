FROM {{fct_daily_court_stats}} SEMI JOIN {{stg_reservations}} USING (venue_id, court_number, reservation_date)
