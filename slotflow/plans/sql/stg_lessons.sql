SELECT
    * EXCLUDE (loaded_at)
    REPLACE (try_cast(duration_minutes AS DECIMAL(6, 0))::INT AS duration_minutes)
    RENAME (level AS skill_level),
    try_cast(court_id[-1] AS INT) AS court_number
FROM lessons
