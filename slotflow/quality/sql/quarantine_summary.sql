WITH findings AS (
    SELECT 'court_usage' AS source_name, loaded_at, reason FROM {{parsed_raw_bookings}}
    UNION ALL
    SELECT 'club_members', loaded_at, unnest([
        CASE WHEN dienstenpunten_dit_seizoen NOT BETWEEN -999 AND 999
            THEN 'oversized number in services_current_year' END,
        CASE WHEN abs(tennis_speelsterkte_enkel) >= 9.5 THEN 'oversized number in singles_level' END,
        CASE WHEN abs(tennis_speelsterkte_dubbel) >= 9.5 THEN 'oversized number in doubles_level' END,
        CASE WHEN abs(padel_speelsterkte) >= 9.5 THEN 'oversized number in padel_level' END,
        CASE WHEN geboortedatum NOT SIMILAR TO '\d\d?/\d\d?/\d{4}'
            OR (geboortedatum IS NOT NULL AND try_strptime(geboortedatum, '%d/%m/%Y') IS NULL)
            THEN 'unreadable date in birth_date' END,
        CASE WHEN lid_sinds NOT SIMILAR TO '\d\d?/\d\d?/\d{4}'
            OR (lid_sinds IS NOT NULL AND try_strptime(lid_sinds, '%d/%m/%Y') IS NULL)
            THEN 'unreadable date in member_since' END
    ])
    FROM club_members
    UNION ALL
    SELECT 'weather_data', loaded_at, unnest([
        CASE WHEN precipprob NOT BETWEEN -999 AND 999 THEN 'oversized number in precipitation_probability' END,
        CASE WHEN abs(uvindex) >= 99.5 THEN 'oversized number in uv_index' END,
        CASE WHEN abs(severerisk) >= 99.5 THEN 'oversized number in severe_risk' END
    ])
    FROM weather_data
)
SELECT source_name, reason, date_trunc('month', loaded_at)::DATE AS month, count(*) AS findings
FROM findings
WHERE reason IS NOT NULL
GROUP BY ALL
