SELECT * EXCLUDE (loaded_at) FROM coaches
