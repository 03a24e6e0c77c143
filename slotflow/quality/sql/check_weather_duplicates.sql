WITH repeated AS (
    SELECT
        venue_id, datetime, count(*) AS row_count,
        coalesce(row_count = 2 AND strftime(datetime, '%a %m-%d %H') SIMILAR TO 'Sun 10-(2[5-9]|3.) 02', false)
            AS is_excused
    FROM {{stg_weather}}
    GROUP BY venue_id, datetime
    HAVING row_count > 1
)
SELECT venue_id, datetime AS observation_datetime, row_count, 'unexpected duplicate timestamp shape' AS issue_type
FROM repeated
WHERE NOT is_excused
UNION ALL
SELECT venue_id, min(datetime), 2 * count(*), 'multiple DST fallback duplicate groups in one year'
FROM repeated
WHERE is_excused
GROUP BY venue_id, year(datetime)
HAVING count(*) > 1
