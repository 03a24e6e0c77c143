SELECT venue_id, court_number, reservation_date FROM {{open_hour_slots}} WHERE kind = 'empty day'
