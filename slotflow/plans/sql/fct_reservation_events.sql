SELECT
    reservation_id, venue_id, reservation_date, court_number, start_time, end_time, duration_in_mins,
    dayofweek(reservation_date)::INT AS day_of_week, strftime(reservation_date, '%a') AS day_of_week_name,
    start_time[:2]::INT AS start_hour,
    m.member_id, gender, age_group, city, current_type_of_membership, is_club_member, is_knltb_member
FROM {{kept_bookings}} AS b
LEFT JOIN {{dim_members}} AS m ON m.member_id = b.member_id
WHERE reservation_type = 'Gereserveerd' AND year(reservation_date) IN (2022, 2023)
