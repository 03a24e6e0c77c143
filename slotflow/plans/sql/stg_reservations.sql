SELECT
    venue_id, reservation_date, starts::VARCHAR AS start_time, ends::VARCHAR AS end_time,
    uren AS duration_in_hours, try_cast(banen[-1] AS INT) AS court_number,
    inschrijver_persoon1 AS player_1, persoon2 AS player_2, persoon3 AS player_3, persoon4 AS player_4,
    try_cast(round(clublidnummer) AS BIGINT) AS member_id,
    type AS reservation_type, beschrijving AS event_description
FROM {{readable_raw_bookings}}
