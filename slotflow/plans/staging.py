"""Staging: rename raw columns to English and cast their types. Every step is a projection, without a shuffle."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotflow.functions.clock import format_clock, parse_mixed_times
from slotflow.functions.dates import (
    parse_day_first_dates,
    parse_iso_date,
    parse_local_timestamp,
)
from slotflow.functions.numbers import narrow_to_digits, nearest_bigint, parse_float
from slotflow.functions.text import (
    extract_resource_number,
    parse_yes_no,
    title_case_places,
)
from slotflow.operators.audits import Rule, first_violated_rule
from slotflow.operators.frames import with_columns_no_pushdown


class FieldMapping(NamedTuple):
    """A staged column, its raw source column, the conversion, and the issue to report if the conversion fails."""

    name: str
    source: str
    convert: Callable[[str], Column] = F.col
    issue: str | None = None

    @property
    def value(self) -> Column:
        return self.convert(self.source).alias(self.name)

    @property
    def is_lost(self) -> Column:
        return F.col(self.source).isNotNull() & self.convert(self.source).isNull()


def _integer_field(name: str, source: str, digits: int) -> FieldMapping:
    return FieldMapping(
        name, source, partial(narrow_to_digits, digits=digits), "oversized number"
    )


MEMBER_FIELDS = (
    FieldMapping("member_id", "clublidnummer"),
    FieldMapping("post_code", "postcode"),
    FieldMapping("city", "woonplaats", title_case_places),
    FieldMapping("country", "land", title_case_places),
    FieldMapping("labels", "labels"),
    FieldMapping("roll", "rollen"),
    FieldMapping("is_club_member", "clublid", parse_yes_no),
    FieldMapping("is_knltb_member", "bondslid", parse_yes_no),
    FieldMapping("gender", "geslacht"),
    FieldMapping("current_type_of_membership", "actieve_lidmaatschap_pen"),
    FieldMapping(
        "current_membership_start_date",
        "actieve_lidmaatschap_pen_datum",
        parse_day_first_dates,
    ),
    FieldMapping("inactive_type_of_membership", "inactieve_lidmaatschap_pen"),
    FieldMapping(
        "former_membership_start_date",
        "inactieve_lidmaatschap_pen_datum",
        parse_day_first_dates,
    ),
    FieldMapping("active_products", "actieve_product_en"),
    FieldMapping(
        "active_product_date", "actieve_product_en_datum", parse_day_first_dates
    ),
    FieldMapping("inactive_products", "inactieve_product_en"),
    FieldMapping(
        "inactive_products_date", "inactieve_product_en_datum", parse_day_first_dates
    ),
    FieldMapping(
        "additional_information",
        "extra_informatie",
        lambda source: F.col(source).cast("string"),
    ),
    FieldMapping("reasons_for_cancellation", "opzegreden"),
    FieldMapping("reasons_for_cancellation_comment", "opzegreden_opmerking"),
    FieldMapping("club_app_login_date", "clubapp_login", parse_day_first_dates),
    _integer_field("services_current_year", "dienstenpunten_dit_seizoen", 3),
    _integer_field("singles_level", "tennis_speelsterkte_enkel", 1),
    _integer_field("doubles_level", "tennis_speelsterkte_dubbel", 1),
    _integer_field("padel_level", "padel_speelsterkte", 1),
    FieldMapping("ranking_singles", "tennis_rating_enkel", parse_float),
    FieldMapping("ranking_doubles", "tennis_rating_dubbel", parse_float),
    FieldMapping("ranking_padel", "padel_rating", parse_float),
    FieldMapping("choice_of_membership", "keuze_lidmaatschap"),
    FieldMapping("volunteer_type", "vrijwilligers"),
    FieldMapping(
        "birth_date", "geboortedatum", parse_day_first_dates, "unreadable date"
    ),
    FieldMapping("member_since", "lid_sinds", parse_day_first_dates, "unreadable date"),
)

WEATHER_FIELDS = (
    FieldMapping("venue_id", "venue_id"),
    FieldMapping("datetime", "datetime", parse_local_timestamp),
    FieldMapping("temperature", "temp"),
    FieldMapping("thermal_sensation", "feelslike"),
    FieldMapping("dew", "dew"),
    FieldMapping("humidity", "humidity"),
    FieldMapping("precipitation", "precip"),
    _integer_field("precipitation_probability", "precipprob", 3),
    FieldMapping("precipitation_type", "preciptype"),
    FieldMapping("snow", "snow"),
    FieldMapping("snow_depth", "snowdepth"),
    FieldMapping("wind_gust", "windgust"),
    FieldMapping("wind_speed", "windspeed"),
    FieldMapping("wind_direction", "winddir"),
    FieldMapping("sea_level_pressure", "sealevelpressure"),
    FieldMapping("cloud_cover", "cloudcover"),
    FieldMapping("visibility", "visibility"),
    FieldMapping("solar_radiation", "solarradiation"),
    FieldMapping("solar_energy", "solarenergy"),
    _integer_field("uv_index", "uvindex", 2),
    _integer_field("severe_risk", "severerisk", 2),
    FieldMapping("conditions", "conditions"),
    FieldMapping("icon", "icon"),
    FieldMapping("stations", "stations"),
)

# Staged booking columns mapped to their raw columns. The order is the tie-break order for conflicting bookings.
_BOOKING_COLUMN_MAPPING = {
    "venue_id": "venue_id",
    "reservation_date": "startdatum",
    "starts": "begintijd",
    "ends": "eindtijd",
    "duration_in_hours": "uren",
    "court_number": "banen",
    "player_1": "inschrijver_persoon1",
    "player_2": "persoon2",
    "player_3": "persoon3",
    "player_4": "persoon4",
    "member_id": "clublidnummer",
    "reservation_type": "type",
    "event_description": "beschrijving",
}
BOOKING_INPUT_COLUMNS = (*_BOOKING_COLUMN_MAPPING.values(), "loaded_at")

# Rules that reject a booking. A missing time is allowed: the booking is published but excluded from timelines.
_BOOKING_PARSE_RULES = (
    Rule("unreadable date", "reservation_date IS NULL"),
    Rule("unreadable start time", "begintijd IS NOT NULL AND starts IS NULL"),
    Rule("unreadable end time", "eindtijd IS NOT NULL AND ends IS NULL"),
    Rule("unreadable court", "court_number IS NULL"),
)


def _fail_on_invalid_rows(rows: DataFrame, error_message: Column) -> DataFrame:
    """Fail the job on any row with an error message. Uses a filter so column pruning cannot remove the check."""
    return rows.filter(
        F.when(error_message.isNull(), True).otherwise(F.raise_error(error_message))
    )


def parse_bookings(raw: DataFrame) -> DataFrame:
    """Parse each raw booking's date, court and times (in seconds), setting ``reason`` if parsing fails."""
    parsed_cols = {
        "reservation_date": parse_iso_date("startdatum"),
        "starts": parse_mixed_times("begintijd"),
        "ends": parse_mixed_times("eindtijd"),
    }
    df = raw.withColumn("court_number", extract_resource_number("banen"))
    return with_columns_no_pushdown(df, parsed_cols).withColumn(
        "reason", first_violated_rule(_BOOKING_PARSE_RULES)
    )


def stage_bookings(raw: DataFrame) -> DataFrame:
    """Convert all raw bookings to typed columns. Invalid rows also carry a ``reason`` and their ``raw`` values.

    The ``raw`` struct holds the columns needed to restage a corrected row, but not the booker's contact details.
    """
    raw_struct = F.when(F.col("reason").isNotNull(), F.struct(*BOOKING_INPUT_COLUMNS))
    typed_df = parse_bookings(raw).withColumns(
        {"member_id": nearest_bigint("clublidnummer"), "raw": raw_struct}
    )
    renames = {
        source: name
        for name, source in _BOOKING_COLUMN_MAPPING.items()
        if name not in typed_df.columns
    }
    return typed_df.withColumnsRenamed(renames).select(
        *_BOOKING_COLUMN_MAPPING, "reason", "raw"
    )


def readable_bookings(staged: DataFrame, *, strict_parsing: bool = False) -> DataFrame:
    """Return valid bookings, including duplicates and cancellations, with ``starts`` and ``ends`` in seconds."""
    valid_df = (
        _fail_on_invalid_rows(staged, F.col("reason"))
        if strict_parsing
        else staged.filter("reason IS NULL")
    )
    return valid_df.select(*_BOOKING_COLUMN_MAPPING)


def unreadable_bookings(staged: DataFrame) -> DataFrame:
    """Return the raw rows that ``readable_bookings`` rejects, with the ``reason``."""
    return staged.filter("reason IS NOT NULL").select("raw.*", "reason")


def with_clock_text(rows: DataFrame) -> DataFrame:
    """Format ``starts`` and ``ends`` as the published ``start_time`` and ``end_time``, preserving column order."""
    formatted_df = rows.withColumns(
        {"starts": format_clock("starts"), "ends": format_clock("ends")}
    )
    return formatted_df.withColumnsRenamed({"starts": "start_time", "ends": "end_time"})


def _stage_fields(
    raw: DataFrame, fields: Sequence[FieldMapping], strict: bool
) -> DataFrame:
    if strict:
        rules = [
            Rule(f"{field.issue} in {field.source}", field.is_lost)
            for field in fields
            if field.issue
        ]
        raw = _fail_on_invalid_rows(raw, first_violated_rule(rules))
    return raw.select(*(field.value for field in fields))


def find_conversion_failures(
    raw: DataFrame, fields: Sequence[FieldMapping], row_key: Column
) -> DataFrame:
    """Return the values that would fail strict parsing: ``row_key``, ``column_name``, ``raw_value``, ``issue``."""

    def build_failure_struct(field: FieldMapping) -> Column:
        details = F.struct(
            F.lit(field.name).alias("column_name"),
            F.col(field.source).cast("string").alias("raw_value"),
            F.lit(field.issue).alias("issue"),
        )
        return F.when(field.is_lost, details)

    failures = F.array_compact(
        F.array(*(build_failure_struct(field) for field in fields if field.issue))
    )
    return raw.select(
        row_key.cast("string").alias("row_key"), "loaded_at", F.inline(failures)
    )


def stage_roster_loads(raw: DataFrame, *, strict_parsing: bool = False) -> DataFrame:
    """Convert roster rows to typed columns, keeping each row's ``loaded_at``."""
    return _stage_fields(
        raw, (*MEMBER_FIELDS, FieldMapping("loaded_at", "loaded_at")), strict_parsing
    )


def stage_members(roster_loads: DataFrame) -> DataFrame:
    """Return the typed roster rows from all loads, without ``loaded_at``."""
    return roster_loads.drop("loaded_at")


def lost_member_values(raw: DataFrame) -> DataFrame:
    """Return the roster values that failed conversion and became null, keyed by member ID."""
    return find_conversion_failures(raw, MEMBER_FIELDS, F.col("clublidnummer"))


def stage_weather(raw: DataFrame, *, strict_parsing: bool = False) -> DataFrame:
    """Stage weather readings in local time. Rows with an unparseable timestamp are kept with a null timestamp."""
    return _stage_fields(raw, WEATHER_FIELDS, strict_parsing)


def lost_weather_values(raw: DataFrame) -> DataFrame:
    """Return the weather values that failed conversion and became null, keyed by venue and timestamp."""
    return find_conversion_failures(
        raw, WEATHER_FIELDS, F.concat_ws("_", "venue_id", "datetime")
    )


def _stage_typed(raw: DataFrame, **digits: int) -> DataFrame:
    """Stage an already typed source: drop ``loaded_at`` and narrow integer columns to the given digit limits."""
    return raw.drop("loaded_at").withColumns(
        {name: narrow_to_digits(name, limit) for name, limit in digits.items()}
    )


def _stage_court_activity(raw: DataFrame) -> DataFrame:
    return _stage_typed(raw, duration_minutes=6).withColumn(
        "court_number", extract_resource_number("court_id")
    )


def stage_coaches(raw: DataFrame) -> DataFrame:
    """Stage coach records with their values unchanged."""
    return _stage_typed(raw)


def stage_tournaments(raw: DataFrame) -> DataFrame:
    """Stage tournament records, renaming ``name`` to ``tournament_name``."""
    return _stage_typed(raw, max_participants=6, season_year=4).withColumnRenamed(
        "name", "tournament_name"
    )


def stage_products(raw: DataFrame) -> DataFrame:
    """Stage product records, renaming ``name`` to ``product_name``."""
    return _stage_typed(raw, stock_quantity=9).withColumnRenamed("name", "product_name")


def stage_lessons(raw: DataFrame) -> DataFrame:
    """Stage lessons, adding the court number and renaming ``level`` to ``skill_level``."""
    return _stage_court_activity(raw).withColumnRenamed("level", "skill_level")


def stage_tournament_entries(raw: DataFrame) -> DataFrame:
    """Stage tournament entries, renaming ``draw_rank`` to ``seed``."""
    return _stage_typed(raw, draw_rank=4).withColumnRenamed("draw_rank", "seed")


def stage_matches(raw: DataFrame) -> DataFrame:
    """Stage matches, adding the court number."""
    return _stage_court_activity(raw)


def stage_invoices(raw: DataFrame) -> DataFrame:
    """Stage invoices with their values unchanged."""
    return _stage_typed(raw)


def stage_invoice_lines(raw: DataFrame) -> DataFrame:
    """Stage invoice lines; out-of-range quantities become null."""
    return _stage_typed(raw, quantity=6)


def stage_sales(raw: DataFrame) -> DataFrame:
    """Stage shop sales; out-of-range quantities become null."""
    return _stage_typed(raw, quantity=6)


def stage_rentals(raw: DataFrame) -> DataFrame:
    """Stage rentals with their values unchanged."""
    return _stage_typed(raw)
