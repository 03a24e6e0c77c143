SELECT *, CASE table_name
    WHEN 'fct_tournament_entries' THEN (SELECT count(DISTINCT [entry_id]) FROM {{stg_tournament_entries}})
    WHEN 'fct_equipment_rentals' THEN (SELECT count(DISTINCT [rental_id]) FROM {{stg_equipment_rentals}})
    ELSE row_count END AS key_count
FROM (
    FROM {{replaced_table_counts}}
    UNION ALL SELECT 'fct_weather', count(*) FROM {{fct_weather}}
    UNION ALL SELECT 'fct_daily_court_stats', count(*) FROM {{fct_daily_court_stats}}
    UNION ALL SELECT 'fct_hourly_weather_usage', count(*) FROM {{fct_hourly_weather_usage}}
    UNION ALL SELECT 'fct_reservation_events', count(*) FROM {{fct_reservation_events}}
)
