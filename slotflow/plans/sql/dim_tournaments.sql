SELECT DISTINCT ON (tournament_id)
    tournament_id, tournament_name, start_date, end_date, end_date - start_date + 1 AS duration_days,
    end_date > start_date AS is_multi_day, category, entry_fee, max_participants, season_year
FROM {{stg_tournaments}} AS whole_row
ORDER BY start_date NULLS LAST, whole_row
