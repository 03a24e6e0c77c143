SELECT unnest(
    generate_series(DATE '2022-01-01', DATE '2022-03-19', INTERVAL 1 DAY)
    || generate_series(DATE '2022-12-06', DATE '2023-03-26', INTERVAL 1 DAY)
)::DATE AS reservation_date
