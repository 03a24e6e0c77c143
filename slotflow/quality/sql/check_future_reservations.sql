SELECT reservation_id, venue_id, reservation_date FROM {{fct_reservations}} WHERE reservation_date > (FROM run)
