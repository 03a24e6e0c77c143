"""Audits of the club's business rules. Each job accepts arguments that override its default rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.functions.json_text import json_element_count, json_field, json_key_count
from slotflow.functions.numbers import sum_money
from slotflow.operators.audits import (
    DegreeLimit,
    Rule,
    audit_child_coverage,
    audit_degrees,
    audit_edge_rules,
    audit_json,
    audit_row_rules,
    forbidden_pair_rule,
)
from slotflow.plans.club import Club

ROSTER_RULES = (
    Rule("blank post code", "post_code IS NULL OR trim(post_code) = ''"),
    Rule("short post code", "length(post_code) < 6"),
    Rule(
        "bad post code",
        r"post_code NOT RLIKE r'^[0-9]{4} ?[A-Z]{2}\z'",
        scope="country = 'Nederland'",
    ),
    Rule("unknown gender", "gender IS NULL OR gender NOT IN ('M', 'V', 'X')"),
    Rule(
        "captain without key",
        r"NOT array_contains(split(roll, r'\^'), 'Sleutelhouder')",
        scope=r"array_contains(split(roll, r'\^'), 'Captain')",
    ),
)

INVOICE_RULES = (
    Rule("no lines", "line_count = 0"),
    Rule("no charge", "charge_count = 0"),
    Rule("total differs", "NOT total_amount <=> lines_total"),
)

# Membership types that must not play each other, as (rule name, first type, second type).
FORBIDDEN_PAIRS = (("junior against senior", "Junior", "Senior"),)


def build_manifest_rules() -> list[Rule]:
    """Build the validation rules for a delivered file's JSON manifest."""
    channel = json_field("document", "channel")
    return [
        Rule("not an object", "document IS NULL"),
        Rule("no system", json_field("document", "sender.system").isNull()),
        Rule("channel not allowed", channel.isNull() | ~channel.isin("sftp", "upload")),
        Rule("too many readers", json_element_count("document", "readers") > 3),
        Rule("too many keys", json_key_count("document") > 3),
    ]


def audit_member_rules(
    spark: SparkSession, source_dir: str, rules: Sequence[Rule] = ROSTER_RULES
) -> DataFrame:
    """Return members whose current record violates a roster rule."""
    return audit_row_rules(Club(spark, source_dir)["dim_members"], rules).select(
        "member_id", "rule_broken"
    )


def audit_json_fields(
    spark: SparkSession, source_dir: str, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Return delivered files whose manifest violates a rule. Some senders double-encode the manifest."""
    files_df = Club(spark, source_dir)["export_files"]
    violations_df = audit_json(
        files_df, "manifest", build_manifest_rules() if rules is None else rules
    )
    return violations_df.select("file_path", "rule_broken")


def audit_match_pairings(
    spark: SparkSession,
    source_dir: str,
    forbidden: Sequence[tuple[str, str, str]] = FORBIDDEN_PAIRS,
) -> DataFrame:
    """Return matches where a known player 1 faces an unknown opponent, themselves or a forbidden membership type."""
    club = Club(spark, source_dir)
    rules = [
        Rule("unknown opponent", "NOT second_known"),
        Rule("same player", "player1_member_id = player2_member_id"),
        *(forbidden_pair_rule(*pair) for pair in forbidden),
    ]
    violations_df = audit_edge_rules(
        club["stg_tournament_matches"],
        ("player1_member_id", "player2_member_id"),
        club["dim_members"],
        "member_id",
        "current_type_of_membership",
        rules,
    )
    return violations_df.filter("first_known").selectExpr(
        "match_id",
        "first_class AS player1_class",
        "second_class AS player2_class",
        "rule_broken",
    )


def audit_degree_limits(
    spark: SparkSession, source_dir: str, most_pupils: int = 8, most_coaches: int = 5
) -> DataFrame:
    """Return coaches with too many distinct pupils, and pupils with too many distinct coaches."""
    limits = [
        DegreeLimit(f"more than {most_pupils} pupils", "coach_id", most_pupils),
        DegreeLimit(f"more than {most_coaches} coaches", "member_id", most_coaches),
    ]
    return audit_degrees(
        Club(spark, source_dir)["lessons"], ("coach_id", "member_id"), limits
    )


def audit_invoice_coverage(
    spark: SparkSession, source_dir: str, rules: Sequence[Rule] = INVOICE_RULES
) -> DataFrame:
    """Return invoices with no lines, no charges, or a total that differs from the sum of their lines."""
    club = Club(spark, source_dir)
    measures = {
        "line_count": F.count("*"),
        "charge_count": F.count_if(F.col("line_amount") > 0),
        "lines_total": sum_money("line_amount"),
    }
    violations_df = audit_child_coverage(
        club["invoices"], club["invoice_line_items"], "invoice_id", measures, rules
    )
    return violations_df.select(
        "invoice_id", "line_count", "lines_total", "total_amount", "rule_broken"
    )
