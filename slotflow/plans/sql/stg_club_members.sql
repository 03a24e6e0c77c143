SELECT * EXCLUDE (loaded_at) FROM {{roster_loads}}
