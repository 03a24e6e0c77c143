WITH wet AS (
    SELECT venue_id, date_trunc('hour', datetime) AS hour, max(precipitation) AS precipitation
    FROM {{stg_weather}}
    WHERE datetime IS NOT NULL AND precipitation > 2 AND NOT isnan(precipitation)
    GROUP BY ALL
)
SELECT
    venue_id, min(hour) AS spell_start, max(hour) + INTERVAL 1 HOUR AS spell_end,
    count(*) AS wet_hours, max(precipitation) AS max_precipitation
FROM (SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY hour) AS position FROM wet)
GROUP BY venue_id, hour - to_hours(position)
