WITH june AS (
    WITH court_usage AS (FROM main.court_usage WHERE loaded_at < '2023-06-16'),
        club_members AS (FROM main.club_members WHERE loaded_at < '2023-06-16')
    FROM {{fct_reservation_events}}
), august AS (
    WITH court_usage AS (FROM main.court_usage WHERE loaded_at < '2023-08-16'),
        club_members AS (FROM main.club_members WHERE loaded_at < '2023-08-16')
    FROM {{fct_reservation_events}}
)
FROM june WHERE reservation_date < '2023-05-01'
UNION ALL
FROM august WHERE reservation_date BETWEEN '2023-05-01' AND '2023-08-31'
UNION ALL
FROM {{fct_reservation_events}} WHERE reservation_date >= '2023-09-01'
