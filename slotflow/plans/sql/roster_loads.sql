WITH places AS (
    SELECT DISTINCT unnest([woonplaats, land]) AS place FROM club_members
), repaired AS (
    SELECT place, regexp_replace(array_to_string([
        CASE WHEN i = 1 OR place[i - 1] SIMILAR TO '[-\s.,/()]'
                OR (regexp_matches(place, ' [A-Z]{2}$') AND i = length(place))
            THEN place[i] ELSE lower(place[i]) END
        FOR i IN generate_series(1, length(place))
    ], ''), '^Ij', 'IJ') AS titled
    FROM places
    WHERE place = upper(place)
)
SELECT
    clublidnummer AS member_id,
    postcode AS post_code,
    coalesce((SELECT titled FROM repaired WHERE place = woonplaats), woonplaats) AS city,
    coalesce((SELECT titled FROM repaired WHERE place = land), land) AS country,
    labels,
    rollen AS roll,
    CASE lower(trim(clublid, ' ')) WHEN 'ja' THEN true WHEN 'nee' THEN false END AS is_club_member,
    CASE lower(trim(bondslid, ' ')) WHEN 'ja' THEN true WHEN 'nee' THEN false END AS is_knltb_member,
    geslacht AS gender,
    actieve_lidmaatschap_pen AS current_type_of_membership,
    dates[1] AS current_membership_start_date,
    inactieve_lidmaatschap_pen AS inactive_type_of_membership,
    dates[2] AS former_membership_start_date,
    actieve_product_en AS active_products,
    dates[3] AS active_product_date,
    inactieve_product_en AS inactive_products,
    dates[4] AS inactive_products_date,
    extra_informatie::VARCHAR AS additional_information,
    opzegreden AS reasons_for_cancellation,
    opzegreden_opmerking AS reasons_for_cancellation_comment,
    dates[5] AS club_app_login_date,
    try_cast(dienstenpunten_dit_seizoen AS DECIMAL(3, 0))::INT AS services_current_year,
    levels[1] AS singles_level,
    levels[2] AS doubles_level,
    levels[3] AS padel_level,
    try_cast(tennis_rating_enkel AS DOUBLE) AS ranking_singles,
    try_cast(tennis_rating_dubbel AS DOUBLE) AS ranking_doubles,
    try_cast(padel_rating AS DOUBLE) AS ranking_padel,
    keuze_lidmaatschap AS choice_of_membership,
    vrijwilligers AS volunteer_type,
    dates[6] AS birth_date,
    dates[7] AS member_since,
    loaded_at
FROM (
    SELECT
        *,
        [
            CASE WHEN d SIMILAR TO '\d\d?/\d\d?/\d{4}' AND d NOT LIKE '%0000' THEN try_strptime(d, '%d/%m/%Y')::DATE END
            FOR d IN [
                actieve_lidmaatschap_pen_datum, inactieve_lidmaatschap_pen_datum, actieve_product_en_datum,
                inactieve_product_en_datum, clubapp_login, geboortedatum, lid_sinds
            ]
        ] AS dates,
        [
            CASE WHEN abs(l) < 9.5 THEN round(l)::INT END
            FOR l IN [tennis_speelsterkte_enkel, tennis_speelsterkte_dubbel, padel_speelsterkte]
        ] AS levels
    FROM club_members
)
