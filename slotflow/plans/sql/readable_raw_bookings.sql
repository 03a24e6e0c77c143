FROM {{parsed_raw_bookings}} WHERE reason IS NULL
