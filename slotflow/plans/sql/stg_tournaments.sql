SELECT
    tournament_id, name AS tournament_name, start_date, end_date, category, entry_fee,
    try_cast(max_participants AS DECIMAL(6, 0))::INT AS max_participants,
    try_cast(season_year AS DECIMAL(4, 0))::INT AS season_year
FROM tournaments
