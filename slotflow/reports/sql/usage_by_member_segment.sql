SELECT
    date_trunc('month', reservation_date)::DATE AS month, gender, age_group, current_type_of_membership,
    count(*) AS bookings, count(*) FILTER (day_of_week IN (0, 6)) AS weekend_bookings,
    count(DISTINCT member_id) AS members, sum(greatest(duration_in_mins, 0))::BIGINT AS booked_minutes
FROM {{fct_reservation_events}}
GROUP BY ALL
