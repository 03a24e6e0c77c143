"""Data quality test definitions for the warehouse."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotflow.config import MINUTES_PER_DAY, ClubConfig
from slotflow.functions.clock import format_clock
from slotflow.operators import checks
from slotflow.plans.club import Club
from slotflow.plans.courts import BOOKING_KEY, COURT_DAY_KEY

ERROR, WARN, PASS = "error", "warn", "pass"

# Key column used to identify failing rows in each table.
_ROW_KEYS = {
    "fct_weather": "venue_id",
    "fct_reservations": "reservation_id",
    "fct_lessons": "lesson_id",
    "fct_tournament_entries": "entry_id",
    "fct_matches": "match_id",
    "fct_invoices": "invoice_id",
    "fct_invoice_line_items": "line_item_id",
    "fct_sales_transactions": "transaction_id",
    "fct_equipment_rentals": "rental_id",
}

# Staging relations whose tested columns already have their published values. Until a table is stored,
# testing these gives the same result and avoids the table's joins and deduplication.
_STAGING_RELATIONS = {
    "dim_members": "stg_club_members",
    "dim_coaches": "stg_coaches",
    "dim_tournaments": "stg_tournaments",
    "dim_products": "stg_products",
    "fct_lessons": "stg_lessons",
    "fct_tournament_entries": "stg_tournament_entries",
    "fct_matches": "stg_tournament_matches",
    "fct_invoices": "stg_invoices",
    "fct_sales_transactions": "stg_sales_transactions",
    "fct_equipment_rentals": "stg_equipment_rentals",
}


class DataTest(NamedTuple):
    """A data quality check on one relation.

    ``failures`` returns the failing rows. A test with ``columns`` is reported per column, and its failing rows
    identify the column in ``target`` as ``table.column``. Row-level tests also define ``conditions``, one failure
    predicate per target, so that several tests can be counted in a single scan.
    """

    check_name: str
    table: str
    failures: Callable[[Club], DataFrame]
    columns: tuple[str, ...] = ()
    severity: str = ERROR
    conditions: Callable[[ClubConfig], list[Column]] | None = None

    @property
    def targets(self) -> list[str]:
        return [f"{self.table}.{column}" for column in self.columns] or [""]


def get_rows_to_test(club: Club, table: str) -> DataFrame:
    """Return the table if it is stored, otherwise the cheapest relation containing its tested columns."""
    return club[table if club.is_given(table) else _STAGING_RELATIONS.get(table, table)]


def required(table: str, *columns: str) -> DataTest:
    def find_nulls(club: Club) -> DataFrame:
        nulls = checks.check_not_null(
            get_rows_to_test(club, table), _ROW_KEYS[table], columns
        )
        return nulls.selectExpr(f"'{table}.' || column_name AS target", "row_key")

    return DataTest(
        "check_required_values",
        table,
        find_nulls,
        columns,
        conditions=lambda _: [*map(F.isnull, columns)],
    )


def unique(table: str, column: str, within: tuple[str, ...] = ()) -> DataTest:
    def find_duplicates(club: Club) -> DataFrame:
        duplicates = checks.check_unique(club[table], column, within)
        return duplicates.selectExpr(
            f"'{table}.{column}' AS target",
            f"string({column}) AS key_value",
            "row_count",
        )

    return DataTest("check_unique_keys", table, find_duplicates, (column,))


def _make_orphan_finder(
    table: str, columns: tuple[str, ...], parent: str, parent_column: str
) -> Callable[[Club], DataFrame]:
    def find_orphans(club: Club) -> DataFrame:
        child_df = get_rows_to_test(club, table)
        parent_df = get_rows_to_test(club, parent)
        orphans = checks.check_foreign_key(
            child_df, _ROW_KEYS[table], columns, parent_df, parent_column
        )
        return orphans.selectExpr(
            f"'{table}.' || column_name AS target", "row_key", "value AS missing_value"
        )

    return find_orphans


def foreign_key_test(table: str, column: str, parent: str) -> DataTest:
    return DataTest(
        "check_foreign_keys",
        table,
        _make_orphan_finder(table, (column,), parent, column),
        (column,),
    )


def member_reference_test(table: str, *columns: str, severity: str = ERROR) -> DataTest:
    find_orphans = _make_orphan_finder(table, columns, "dim_members", "member_id")
    return DataTest("check_member_references", table, find_orphans, columns, severity)


def _find_duplicate_bookings(club: Club) -> DataFrame:
    duplicates = checks.check_unique_combination(club["readable_bookings"], BOOKING_KEY)
    return duplicates.select(
        *COURT_DAY_KEY, format_clock("starts").alias("start_time"), "row_count"
    )


def _find_courts_out_of_range(club: Club) -> DataFrame:
    courts = club.config.court_numbers
    out_of_range = checks.check_between(
        club["stg_reservations"], "court_number", min(courts), max(courts)
    )
    return out_of_range.select(*COURT_DAY_KEY, "start_time")


def _is_out_of_range(config: ClubConfig) -> list[Column]:
    return [
        ~F.col("court_number").between(
            min(config.court_numbers), max(config.court_numbers)
        )
    ]


def _find_incomplete_days(club: Club) -> DataFrame:
    return checks.check_totals(
        club["fct_court_usage"], COURT_DAY_KEY, "duration_in_mins", MINUTES_PER_DAY
    )


def _find_court_coverage_gaps(club: Club) -> DataFrame:
    coverage_gaps = checks.check_equal_coverage(club["fct_court_usage"], *COURT_DAY_KEY)
    return coverage_gaps.withColumnsRenamed(
        {"part_values": "court_days", "group_values": "venue_days"}
    )


def _find_future_reservations(club: Club) -> DataFrame:
    recent_reservations = club.dated_from("court_usage", club.config.as_of)[
        "fct_reservations"
    ]
    future_reservations = checks.check_not_future(
        recent_reservations, "reservation_date", club.config.as_of
    )
    return future_reservations.select("reservation_id", "venue_id", "reservation_date")


def _is_in_future(config: ClubConfig) -> list[Column]:
    return [F.col("reservation_date") > config.as_of]


def _find_weather_duplicates(club: Club) -> DataFrame:
    duplicates = checks.check_dst_duplicates(
        club["stg_weather"], ["venue_id"], "datetime"
    )
    return duplicates.select(
        "venue_id",
        F.col("datetime").alias("observation_datetime"),
        "row_count",
        "issue_type",
    )


DATA_TESTS = (
    required("fct_weather", "datetime"),
    required("fct_reservations", "reservation_id", "start_time", "end_time"),
    required("fct_lessons", "lesson_date"),
    required("fct_invoices", "total_amount"),
    required("fct_sales_transactions", "product_id"),
    # A member can reappear in later roster loads, so check uniqueness per load.
    unique("club_members", "clublidnummer", within=("loaded_at",)),
    unique("coaches", "coach_id"),
    unique("tournaments", "tournament_id"),
    unique("products", "product_id"),
    unique("lessons", "lesson_id"),
    unique("tournament_matches", "match_id"),
    unique("invoices", "invoice_id"),
    unique("invoice_line_items", "line_item_id"),
    unique("sales_transactions", "transaction_id"),
    foreign_key_test("fct_lessons", "coach_id", "dim_coaches"),
    foreign_key_test("fct_tournament_entries", "tournament_id", "dim_tournaments"),
    foreign_key_test("fct_matches", "tournament_id", "dim_tournaments"),
    foreign_key_test("fct_invoice_line_items", "invoice_id", "fct_invoices"),
    foreign_key_test("fct_sales_transactions", "product_id", "dim_products"),
    foreign_key_test("fct_equipment_rentals", "product_id", "dim_products"),
    # These four systems also serve people who are not on the roster, so orphaned rows are only warnings.
    member_reference_test("fct_lessons", "member_id", severity=WARN),
    member_reference_test("fct_tournament_entries", "member_id", severity=WARN),
    member_reference_test("fct_invoices", "member_id", severity=WARN),
    member_reference_test("fct_invoice_line_items", "member_id", severity=WARN),
    member_reference_test("fct_sales_transactions", "member_id"),
    member_reference_test("fct_equipment_rentals", "member_id"),
    member_reference_test(
        "fct_matches", "player1_member_id", "player2_member_id", "winner_member_id"
    ),
    DataTest("check_duplicate_bookings", "readable_bookings", _find_duplicate_bookings),
    DataTest(
        "check_court_range",
        "readable_bookings",
        _find_courts_out_of_range,
        conditions=_is_out_of_range,
    ),
    DataTest("check_day_totals", "fct_court_usage", _find_incomplete_days),
    DataTest("check_court_coverage", "fct_court_usage", _find_court_coverage_gaps),
    DataTest(
        "check_future_reservations",
        "fct_reservations",
        _find_future_reservations,
        conditions=_is_in_future,
    ),
    DataTest("check_weather_duplicates", "stg_weather", _find_weather_duplicates),
)
