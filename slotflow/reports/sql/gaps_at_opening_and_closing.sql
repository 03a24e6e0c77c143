SELECT * EXCLUDE (kind) FROM {{open_hour_slots}} WHERE kind = 'edge gap'
