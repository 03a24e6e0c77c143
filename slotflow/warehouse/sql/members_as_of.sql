SELECT as_of, history.* EXCLUDE (version_id, post_code, updated_at)
FROM (VALUES (TIMESTAMP '2022-07-01 06:00:00'), (TIMESTAMP '2023-05-15 00:00:00')) AS instants(as_of)
JOIN {{snapshot_members}} AS history ON valid_from <= as_of AND as_of < coalesce(valid_to, 'infinity')
