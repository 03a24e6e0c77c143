SELECT
    lesson_id, lesson_date, start_time,
    CASE WHEN start_time SIMILAR TO '([01]\d|2[0-3])(:[0-5]\d){2}' THEN start_time[:2]::INT END AS start_hour,
    dayofweek(lesson_date)::INT AS day_of_week, strftime(lesson_date, '%a') AS day_of_week_name,
    isodow(lesson_date) > 5 AS is_weekend, duration_minutes, lesson_type, skill_level, price, status,
    status = 'Cancelled' AS is_cancelled, court_id, court_number,
    coach_id, full_name AS coach_name, specialty AS coach_specialty,
    member_id, gender, age_group, city, current_type_of_membership, created_at
FROM {{stg_lessons}}
LEFT JOIN {{dim_coaches}} USING (coach_id)
LEFT JOIN {{member_profiles}} USING (member_id)
