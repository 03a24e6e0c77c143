SELECT DISTINCT ON (member_id)
    * EXCLUDE (loaded_at),
    (2023 - year(birth_date))::INT AS age,
    (floor((2023 - year(birth_date)) / 10) * 10)::INT AS age_group,
    ((2023 - year(member_since)) * 12 + 12 - month(member_since))::INT AS membership_length_in_months
FROM {{roster_loads}} AS whole_row
ORDER BY member_since DESC NULLS FIRST, loaded_at DESC, whole_row
