WITH totals AS (
    SELECT
        venue_id,
        CASE WHEN ideal_weather THEN 'ideal'
            WHEN precipitation > 2 AND NOT isnan(precipitation) THEN 'heavy rain'
            WHEN precipitation > 0 AND NOT isnan(precipitation) THEN 'light rain'
            WHEN NOT ideal_weather THEN 'other' ELSE 'unknown' END AS weather_class,
        count(*) AS court_hours,
        sum(booked_slots)::BIGINT AS booked_slots,
        sum(available_slots)::BIGINT AS available_slots
    FROM {{fct_hourly_weather_usage}}
    GROUP BY ALL
)
SELECT
    *,
    ((20000 * booked_slots // nullif(booked_slots + available_slots, 0) + 1) // 2 * 0.01)::DECIMAL(23, 2)
        AS utilization_pct
FROM totals
