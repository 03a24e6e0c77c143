SELECT unnest(generate_series(DATE '2022-01-01', as_of, INTERVAL 1 DAY))::DATE AS date_key FROM run
