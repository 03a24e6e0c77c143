SELECT *, reservation_date IN {{winter_break_days}} AS is_winter_break FROM {{court_days}}
