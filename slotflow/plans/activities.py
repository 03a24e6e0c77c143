"""Fact tables for lessons, tournaments, billing and the shop.

Every staged row is preserved. A row that references an unknown member, coach, tournament, invoice or product keeps
its foreign key and gets null attributes; the data tests report it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotflow.functions.clock import hour_of_day, parse_clock
from slotflow.functions.dates import weekday_columns
from slotflow.operators.joins import (
    join_dimension,
    join_dimension_on_string_key,
    disable_broadcast,
)

INVOICE_HEADER = ("invoice_date", "member_id")


def _with_member_profile(
    facts: DataFrame, members: DataFrame, *extra_attributes: str
) -> DataFrame:
    return join_dimension_on_string_key(
        facts, members, "member_id", ["gender", "age_group", "city", *extra_attributes]
    )


def _with_tournament(facts: DataFrame, tournaments: DataFrame) -> DataFrame:
    attributes = ["tournament_name", "category AS tournament_category", "season_year"]
    return join_dimension(facts, tournaments, ["tournament_id"], attributes)


def with_product(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's name, category and brand."""
    attributes = [
        "product_name",
        "category AS product_category",
        "brand AS product_brand",
    ]
    return join_dimension(facts, products, ["product_id"], attributes)


def lessons(staged: DataFrame, coaches: DataFrame, members: DataFrame) -> DataFrame:
    """Enrich lessons with coach attributes, the member's profile, the weekday and the start hour."""
    enriched = join_dimension(
        staged,
        coaches,
        ["coach_id"],
        ["full_name AS coach_name", "specialty AS coach_specialty"],
    )
    return _with_member_profile(
        enriched, members, "current_type_of_membership"
    ).withColumns(
        {
            **weekday_columns("lesson_date"),
            "start_hour": hour_of_day(parse_clock("start_time")),
            "is_cancelled": F.col("status") == "Cancelled",
        }
    )


def tournament_entries(
    staged: DataFrame, tournaments: DataFrame, members: DataFrame
) -> DataFrame:
    """Enrich registrations with tournament attributes and the member's profile."""
    enriched = _with_member_profile(_with_tournament(staged, tournaments), members)
    return enriched.selectExpr("*", "final_placement = 'Champion' AS is_champion")


def matches(staged: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Build match facts. Sets are counted by splitting the score on commas, so a walkover counts as one set."""
    return _with_tournament(staged, tournaments).selectExpr(
        "*",
        "winner_member_id = player1_member_id AS winner_is_player1",
        "bigint(array_size(split(score, ','))) AS sets_played",
    )


def filter_decided_matches(matches: DataFrame) -> DataFrame:
    """Return matches between two distinct players that one of them won, adding ``winner`` and ``loser``."""
    return matches.filter(
        "player1_member_id <> player2_member_id AND winner_member_id IN (player1_member_id, player2_member_id)"
    ).selectExpr(
        "*",
        "winner_member_id AS winner",
        "IF(winner_member_id = player1_member_id, player2_member_id, player1_member_id) AS loser",
    )


def invoices(staged: DataFrame, members: DataFrame) -> DataFrame:
    """Build invoice facts. The flags follow the billing system's status, even when the dates contradict it."""
    return _with_member_profile(
        staged, members, "current_type_of_membership"
    ).selectExpr(
        "*",
        "datediff(paid_date, invoice_date) AS days_to_pay",
        "status = 'Paid' AS is_paid",
        "status = 'Overdue' AS is_overdue",
    )


def invoice_lines(staged: DataFrame, invoices: DataFrame) -> DataFrame:
    """Enrich invoice lines with the date and member from the invoice header."""
    return join_dimension(
        staged, disable_broadcast(invoices), ["invoice_id"], INVOICE_HEADER
    )


def sales(staged: DataFrame, products: DataFrame, members: DataFrame) -> DataFrame:
    """Build sales facts. The gross amount uses the point-of-sale price, which can differ from the catalogue price."""
    return _with_member_profile(with_product(staged, products), members).selectExpr(
        "*",
        "cast(quantity * unit_price AS decimal(14,2)) AS gross_amount",
        "total_amount AS net_amount",
    )


def rentals(staged: DataFrame, products: DataFrame, members: DataFrame) -> DataFrame:
    """Build rental facts. The duration is null for unreturned rentals, and the total is null if ``late_fee`` is."""
    return _with_member_profile(with_product(staged, products), members).selectExpr(
        "*",
        "datediff(return_date, rental_date) AS rental_duration_days",
        "rental_fee + late_fee AS total_fee",
    )
