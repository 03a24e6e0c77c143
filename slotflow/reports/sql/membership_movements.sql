WITH versions AS (
    SELECT member_id, valid_from, valid_to, current_type_of_membership AS tier, reasons_for_cancellation IS NULL AS current
    FROM {{snapshot_members}}
), member_months AS (
    SELECT month::DATE AS month, opening.tier AS was, opening.current AS was_current, closing.tier, closing.current
    FROM range(DATE '2022-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) AS months (month)
    JOIN versions AS closing ON closing.valid_from < month + INTERVAL 1 MONTH
        AND coalesce(closing.valid_to >= month + INTERVAL 1 MONTH, true)
    LEFT JOIN versions AS opening ON opening.member_id = closing.member_id
        AND opening.valid_from < month AND coalesce(opening.valid_to >= month, true)
), sides AS (
    SELECT month, was AS tier, 'opening' AS side,
        CASE WHEN NOT current THEN 'cancelled' WHEN tier IS DISTINCT FROM was THEN 'moved_out' END AS flow
    FROM member_months WHERE was_current
    UNION ALL
    SELECT month, tier, 'closing', CASE
        WHEN was_current IS NULL THEN 'joined' WHEN NOT was_current THEN 'rejoined'
        WHEN tier IS DISTINCT FROM was THEN 'moved_in' END
    FROM member_months WHERE current
)
SELECT
    month, tier, count(*) FILTER (side = 'opening') AS opening_members,
    count(*) FILTER (flow = 'joined') AS joined, count(*) FILTER (flow = 'rejoined') AS rejoined,
    count(*) FILTER (flow = 'moved_in') AS moved_in, count(*) FILTER (flow = 'moved_out') AS moved_out,
    count(*) FILTER (flow = 'cancelled') AS cancelled, count(*) FILTER (side = 'closing') AS closing_members
FROM sides
GROUP BY month, tier
