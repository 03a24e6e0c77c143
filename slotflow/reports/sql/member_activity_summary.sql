WITH events AS (FROM {{fct_reservation_events}})
SELECT
    number AS member_id,
    (SELECT count(*) FROM events WHERE member_id = number) AS bookings,
    (SELECT max(reservation_date) FROM events WHERE member_id = number) AS last_booking_date,
    (SELECT count(*) FROM lessons WHERE member_id = id AND status = 'Completed') AS lessons_completed,
    (SELECT count(*) FROM tournament_matches WHERE id IN (player1_member_id, player2_member_id)) AS matches_played,
    (
        SELECT count(*) FROM tournament_matches
        WHERE id = winner_member_id AND id IN (player1_member_id, player2_member_id)
    ) AS matches_won,
    coalesce((SELECT sum(total_amount) FROM invoices WHERE member_id = id), 0)::DECIMAL(20, 2) AS invoiced_amount,
    coalesce((SELECT sum(total_amount) FROM sales_transactions WHERE member_id = id), 0)::DECIMAL(20, 2) AS shop_amount
FROM (SELECT DISTINCT clublidnummer AS number, clublidnummer::VARCHAR AS id FROM club_members)
