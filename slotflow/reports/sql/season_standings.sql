WITH records AS (
    SELECT
        season_year, tournament_category, member_id, count(*) AS played,
        count(*) FILTER (member_id = winner_member_id) AS won,
        count(*) FILTER (member_id = winner_member_id AND round_name = 'Final') AS titles
    FROM (SELECT *, unnest([player1_member_id, player2_member_id]) AS member_id FROM {{fct_matches}})
    WHERE season_year IS NOT NULL AND player1_member_id <> player2_member_id
        AND winner_member_id IN (player1_member_id, player2_member_id)
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY season_year, tournament_category ORDER BY titles DESC, won DESC)::INT AS place
FROM records
