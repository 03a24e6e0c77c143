WITH a AS (
    WITH court_usage AS (FROM main.court_usage WHERE loaded_at < '2023-06-16')
    FROM {{fct_reservations}}
), b AS (
    FROM {{fct_reservations}}
), sides AS (
    SELECT reservation_date, 'both' AS side FROM (FROM a INTERSECT FROM b)
    UNION ALL SELECT reservation_date, 'a' FROM (FROM a EXCEPT FROM b)
    UNION ALL SELECT reservation_date, 'b' FROM (FROM b EXCEPT FROM a)
)
SELECT
    date_trunc('month', reservation_date)::DATE AS month,
    count(*) FILTER (side = 'both') AS in_both,
    count(*) FILTER (side = 'a') AS only_in_a,
    count(*) FILTER (side = 'b') AS only_in_b
FROM sides
GROUP BY ALL
