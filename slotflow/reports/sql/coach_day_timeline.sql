WITH given AS (
    SELECT coach_id, lesson_date, epoch(try_cast(start_time AS TIME))::BIGINT // 60 AS start_minute, duration_minutes
    FROM lessons
    WHERE coach_id IS NOT NULL AND lesson_date IS NOT NULL AND duration_minutes > 0
        AND status IS DISTINCT FROM 'Cancelled' AND start_time SIMILAR TO '([01]\d|2[0-3])(:[0-5]\d){2}'
), minutes AS (
    SELECT coach_id, lesson_date, minute, count(*) AS depth, count(*) FILTER (minute = start_minute) AS started
    FROM (SELECT *, start_minute + unnest(range(least(duration_minutes, 1440))) AS minute FROM given)
    WHERE minute < 1440
    GROUP BY ALL
)
SELECT
    coach_id, lesson_date, sum(started)::BIGINT AS lesson_count, max(minute) - min(minute) + 1 AS span_minutes,
    count(*) AS busy_minutes, count(*) FILTER (depth > 1) AS double_booked_minutes,
    span_minutes - busy_minutes AS idle_minutes
FROM minutes
GROUP BY coach_id, lesson_date
