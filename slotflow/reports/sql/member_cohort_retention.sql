WITH member_months AS (
    SELECT
        member_id, date_trunc('month', member_since)::DATE AS cohort_month,
        unnest(generate_series(0, membership_length_in_months))::INT AS months_since
    FROM {{dim_members}}
    WHERE year(member_since) IN (2022, 2023)
), played AS (
    SELECT DISTINCT member_id, date_trunc('month', reservation_date) AS month FROM {{fct_reservation_events}}
)
SELECT
    cohort_month, months_since, count(*) AS cohort_size, count(played.month) AS active_members,
    ((20000 * active_members // cohort_size + 1) // 2 * 0.01)::DECIMAL(5, 2) AS active_pct
FROM member_months AS m
LEFT JOIN played ON played.member_id = m.member_id AND played.month = cohort_month + to_months(months_since)
GROUP BY cohort_month, months_since
