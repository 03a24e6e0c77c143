SELECT
    f[1] AS entry_id, f[2] AS tournament_id, f[3] AS member_id, f[4]::DATE AS registration_date,
    try_cast(f[5] AS DECIMAL(4, 0))::INT AS seed, f[6]::DECIMAL(6, 2) AS entry_fee_paid, f[7] AS final_placement
FROM {{dump_records}}
WHERE source_name = 'tournament_entries'
