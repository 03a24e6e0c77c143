SELECT
    *,
    (reservation_type IS NOT DISTINCT FROM 'Gereserveerd')::INT AS booked,
    (reservation_type IS NOT DISTINCT FROM 'Beschikbaar')::INT AS free
FROM {{fct_court_usage}}
WHERE NOT is_winter_break
