SELECT member_id, CASE
    WHEN coalesce(post_code, '') SIMILAR TO ' *' THEN 'blank post code'
    WHEN length(post_code) < 6 THEN 'short post code'
    WHEN country = 'Nederland' AND post_code NOT SIMILAR TO '[0-9]{4} ?[A-Z]{2}' THEN 'bad post code'
    WHEN coalesce(gender, '') NOT SIMILAR TO '[MVX]' THEN 'unknown gender'
    WHEN '^' || roll || '^' LIKE '%^Captain^%' AND '^' || roll || '^' NOT LIKE '%^Sleutelhouder^%'
        THEN 'captain without key'
END AS rule_broken
FROM {{dim_members}}
WHERE rule_broken IS NOT NULL
