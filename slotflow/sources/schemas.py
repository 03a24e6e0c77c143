"""Declared schemas of the raw sources. A source that does not match its schema is rejected."""

# Record schemas of the three exports, using the source systems' column names.
BOOKING_RECORD_SCHEMA = """
    startdatum string, begintijd string, eindtijd string, uren double, opties bigint, banen string,
    inschrijver_persoon1 string, persoon2 string, persoon3 string, persoon4 string, type string,
    beschrijving string, week_year string, month_year string, year double, month double, day_of_week double,
    reserveringsdatum string, bevestiging string, annulering string, voornaam string, tussenvoegsel string,
    achternaam string, e_mail string, telefoonnummer string, sport string, persoon string,
    clublidnummer double, bondsnummer double, naam string, telefoonnummer_1 string, e_mail_1 string,
    bedrag_eur double, kortingsbedrag_giftcard double, kortingsbedrag_promotie double,
    kortingsbedrag_multitickets double, verwijscode double, kortingscode double, status string,
    boekingsbron string"""

MEMBER_RECORD_SCHEMA = """
    clublidnummer bigint, geboortedatum string, postcode string, woonplaats string, land string,
    labels string, rollen string, clublid string, bondslid string, lid_sinds string, geslacht string,
    actieve_lidmaatschap_pen string, actieve_lidmaatschap_pen_datum string,
    inactieve_lidmaatschap_pen string, inactieve_lidmaatschap_pen_datum string,
    actieve_product_en string, actieve_product_en_datum string,
    inactieve_product_en string, inactieve_product_en_datum string,
    extra_informatie double, opzegreden string, opzegreden_opmerking string, extern_id double,
    dienstenpunten_obv_selectie double, clubapp_login string, dienstenpunten_dit_seizoen bigint,
    tennis_speelsterkte_enkel double, tennis_speelsterkte_dubbel double, padel_speelsterkte double,
    tennis_rating_enkel string, tennis_rating_dubbel string, padel_rating string, keuze_lidmaatschap string,
    inschrijfformulier_club string, inschrijfformulier_zomer string, vrijwilligers string"""

WEATHER_RECORD_SCHEMA = """
    name string, datetime string, temp double, feelslike double, dew double, humidity double, precip double,
    precipprob bigint, preciptype string, snow double, snowdepth double, windgust double, windspeed double,
    winddir double, sealevelpressure double, cloudcover double, visibility double, solarradiation double,
    solarenergy double, uvindex double, severerisk double, conditions string, icon string, stations string"""

# Sources delivered as tables. ``loaded_at`` is the row's ingestion timestamp.
RAW_TABLES = {
    "court_usage": f"venue_id bigint, {BOOKING_RECORD_SCHEMA}, loaded_at timestamp_ntz",
    "club_members": f"{MEMBER_RECORD_SCHEMA}, loaded_at timestamp_ntz",
    "weather_data": f"venue_id bigint, {WEATHER_RECORD_SCHEMA}, loaded_at timestamp_ntz",
    "coaches": """
        coach_id string, first_name string, last_name string, email string, phone string, hire_date date,
        specialty string, certification_level string, hourly_rate decimal(6,2), is_active boolean,
        loaded_at timestamp_ntz""",
    "tournaments": """
        tournament_id string, name string, start_date date, end_date date, category string,
        entry_fee decimal(6,2), max_participants bigint, season_year bigint, loaded_at timestamp_ntz""",
    "products": """
        product_id string, name string, category string, brand string, unit_price decimal(8,2),
        is_rentable boolean, rental_fee decimal(6,2), stock_quantity bigint, loaded_at timestamp_ntz""",
    "lessons": """
        lesson_id string, member_id string, coach_id string, court_id string, lesson_date date,
        start_time string, duration_minutes bigint, lesson_type string, level string, price decimal(7,2),
        status string, created_at timestamp_ntz, loaded_at timestamp_ntz""",
    "tournament_matches": """
        match_id string, tournament_id string, player1_member_id string, player2_member_id string,
        court_id string, match_date date, start_time string, duration_minutes bigint,
        winner_member_id string, score string, round_name string, loaded_at timestamp_ntz""",
    "invoices": """
        invoice_id string, member_id string, invoice_date date, due_date date, total_amount decimal(10,2),
        status string, payment_method string, paid_date date, loaded_at timestamp_ntz""",
    "invoice_line_items": """
        line_item_id string, invoice_id string, category string, description string, quantity bigint,
        unit_amount decimal(8,2), line_amount decimal(10,2), loaded_at timestamp_ntz""",
    "sales_transactions": """
        transaction_id string, member_id string, product_id string, transaction_date date, quantity bigint,
        unit_price decimal(8,2), discount_pct decimal(4,2), total_amount decimal(10,2),
        loaded_at timestamp_ntz""",
    "export_files": """
        file_path string, source_name string, venue_id bigint, loaded_at timestamp_ntz, content binary,
        manifest string""",
}

# Sources delivered only as CSV dumps inside ``export_files``.
RAW_DUMPS = {
    "tournament_entries": """
        entry_id string, tournament_id string, member_id string, registration_date date, draw_rank bigint,
        entry_fee_paid decimal(6,2), final_placement string, loaded_at timestamp_ntz""",
    "equipment_rentals": """
        rental_id string, member_id string, product_id string, rental_date date, return_date date,
        rental_fee decimal(6,2), late_fee decimal(6,2), was_returned boolean, loaded_at timestamp_ntz""",
}

SOURCES = RAW_TABLES | RAW_DUMPS

# Columns that must not be null in the three exported sources.
NOT_NULL_COLUMNS = {
    "court_usage": ("venue_id", "startdatum", "banen", "loaded_at"),
    "club_members": ("clublidnummer", "loaded_at"),
    "weather_data": ("venue_id", "datetime", "loaded_at"),
}

# Key columns required to identify a row in each source.
REQUIRED_COLUMNS = {
    "court_usage": ("startdatum", "banen"),
    "club_members": ("clublidnummer",),
    "weather_data": ("datetime",),
    "coaches": ("coach_id",),
    "tournaments": ("tournament_id",),
    "products": ("product_id",),
    "lessons": ("lesson_id",),
    "tournament_entries": ("entry_id",),
    "tournament_matches": ("match_id",),
    "invoices": ("invoice_id",),
    "invoice_line_items": ("line_item_id",),
    "sales_transactions": ("transaction_id",),
    "equipment_rentals": ("rental_id",),
}

# The string column that starts with the record's date, for the two sources that are loaded by date.
DATE_STRING_COLUMNS = {"court_usage": "startdatum", "weather_data": "datetime"}
