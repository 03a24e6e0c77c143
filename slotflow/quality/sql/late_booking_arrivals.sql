SELECT
    venue_id, lookback_days, count(*) AS booking_rows,
    count(*) FILTER (loaded_at::DATE > reservation_date + lookback_days) AS late_rows,
    ((20000 * late_rows // booking_rows + 1) // 2 * 0.01)::DECIMAL(23, 2) AS late_pct
FROM (SELECT *, unnest([0, 1, 7, 30, 90]) AS lookback_days FROM {{readable_raw_bookings}})
GROUP BY venue_id, lookback_days
