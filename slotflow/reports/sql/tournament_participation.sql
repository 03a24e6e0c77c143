WITH entries AS (
    SELECT
        tournament_id, count(*) AS entry_count, count(DISTINCT member_id) AS entrants, sum(entry_fee_paid) AS fees,
        list(member_id) AS registered
    FROM {{stg_tournament_entries}}
    GROUP BY tournament_id
), matches AS (
    SELECT
        tournament_id, count(*) AS match_count, sum(duration_minutes) FILTER (duration_minutes > 0) AS minutes,
        list_distinct(list(player1_member_id) || list(player2_member_id)) AS players
    FROM {{stg_tournament_matches}}
    GROUP BY tournament_id
)
SELECT
    tournament_id, tournament_name, season_year,
    coalesce(entry_count, 0) AS entry_count, coalesce(entrants, 0) AS entrants,
    CASE WHEN max_participants > 0 THEN
        (20000 * coalesce(entrants, 0) + max_participants) // (2 * max_participants) * 0.01
    END::DECIMAL(23, 2) AS fill_pct,
    coalesce(fees, 0)::DECIMAL(20, 2) AS fees_paid,
    coalesce(match_count, 0) AS match_count, coalesce(minutes, 0)::BIGINT AS court_minutes,
    coalesce(len([id FOR id IN players IF NOT list_contains(coalesce(registered, []), id)]), 0) AS unregistered_players
FROM {{dim_tournaments}}
LEFT JOIN entries USING (tournament_id)
LEFT JOIN matches USING (tournament_id)
