WITH members AS (FROM {{member_profiles}})
SELECT
    match_id, a.current_type_of_membership AS player1_class, b.current_type_of_membership AS player2_class,
    CASE WHEN b.member_id IS NULL THEN 'unknown opponent'
        WHEN a.member_id = b.member_id THEN 'same player'
        WHEN list_sort([player1_class, player2_class]) = ['Junior', 'Senior'] THEN 'junior against senior'
    END AS rule_broken
FROM tournament_matches
JOIN members AS a ON a.member_id = player1_member_id
LEFT JOIN members AS b ON b.member_id = player2_member_id
WHERE rule_broken IS NOT NULL
