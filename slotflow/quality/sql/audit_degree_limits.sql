SELECT 'more than 8 pupils' AS rule_broken, coach_id AS node_id, count(DISTINCT member_id) AS link_count
FROM lessons WHERE coach_id IS NOT NULL GROUP BY coach_id HAVING link_count > 8
UNION ALL
SELECT 'more than 5 coaches', member_id, count(DISTINCT coach_id) AS link_count
FROM lessons WHERE member_id IS NOT NULL GROUP BY member_id HAVING link_count > 5
