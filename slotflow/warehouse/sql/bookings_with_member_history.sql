SELECT
    reservation_id, b.member_id, reservation_start, valid_from,
    current_type_of_membership AS type_of_membership, is_club_member, city
FROM {{bridge_member_reservations}} AS b
JOIN {{fct_reservations}} USING (reservation_id)
LEFT JOIN {{snapshot_members}} AS h
    ON h.member_id = b.member_id AND valid_from <= reservation_start
    AND reservation_start < coalesce(valid_to, 'infinity')
