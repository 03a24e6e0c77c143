SELECT member_id::VARCHAR AS member_id, gender, age_group, city, current_type_of_membership FROM {{dim_members}}
