SELECT reservation_id, member_id FROM {{kept_bookings}} WHERE member_id IN (SELECT clublidnummer FROM club_members)
