SELECT
    entry_id, tournament_id, tournament_name, category AS tournament_category, season_year, registration_date, seed,
    entry_fee_paid, final_placement, final_placement = 'Champion' AS is_champion, member_id, gender, age_group, city
FROM {{stg_tournament_entries}}
LEFT JOIN {{dim_tournaments}} USING (tournament_id)
LEFT JOIN {{member_profiles}} USING (member_id)
