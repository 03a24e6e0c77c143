SELECT DISTINCT ON (coach_id)
    coach_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email, phone, hire_date,
    (2023 - year(hire_date))::INT AS years_at_club, specialty, certification_level, hourly_rate, is_active
FROM {{stg_coaches}} AS whole_row
ORDER BY hire_date NULLS LAST, whole_row
