WITH history AS (FROM {{snapshot_members}})
SELECT
    b.member_id, b.valid_from AS changed_at,
    a.current_type_of_membership AS old_type, b.current_type_of_membership AS new_type
FROM history AS a
JOIN history AS b ON a.member_id = b.member_id AND a.valid_to = b.valid_from
WHERE old_type IS DISTINCT FROM new_type
