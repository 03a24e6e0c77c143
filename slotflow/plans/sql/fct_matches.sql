SELECT
    match_id, tournament_id, tournament_name, category AS tournament_category, season_year, round_name, match_date,
    start_time, duration_minutes, court_id, court_number, player1_member_id, player2_member_id, winner_member_id,
    winner_member_id = player1_member_id AS winner_is_player1,
    score, length(score) - length(replace(score, ',', '')) + 1 AS sets_played
FROM {{stg_tournament_matches}}
LEFT JOIN {{dim_tournaments}} USING (tournament_id)
