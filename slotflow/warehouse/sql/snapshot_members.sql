WITH states AS (
    SELECT DISTINCT ON (member_id, loaded_at)
        member_id, loaded_at, post_code,
        struct_pack(
            current_type_of_membership, is_club_member, city, reasons_for_cancellation, singles_level, doubles_level
        ) AS tracked
    FROM {{roster_loads}} AS whole_row
    ORDER BY member_since DESC NULLS FIRST, whole_row
), openings AS (
    SELECT * FROM states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY member_id ORDER BY loaded_at)
)
SELECT
    md5(member_id || '-' || loaded_at) AS version_id, member_id, tracked.*, post_code,
    loaded_at AS updated_at, loaded_at AS valid_from,
    lead(loaded_at) OVER (PARTITION BY member_id ORDER BY loaded_at) AS valid_to
FROM openings
