"""Audit rows, JSON documents, edges and parent-child relationships against ordered business rules.

Each failing record is reported once, with the first rule it violates in ``rule_broken``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotflow.functions.json_text import json_object
from slotflow.operators.frames import with_columns_no_pushdown
from slotflow.operators.joins import join_dimension


class Rule(NamedTuple):
    """A rule that is violated when ``broken_if`` and the optional ``scope`` are both true.

    Each condition is a Column or a SQL expression. A condition that evaluates to null is not a violation.
    """

    name: str
    broken_if: Column | str
    scope: Column | str | None = None


class DegreeLimit(NamedTuple):
    """The maximum number of distinct neighbours allowed for a value of ``column``."""

    name: str
    column: str
    most: int


def _to_condition_column(condition: Column | str) -> Column:
    return F.expr(condition) if isinstance(condition, str) else condition


def first_violated_rule(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule each row violates, or null if it violates none."""
    rule_name = F.when(F.lit(False), F.lit(None).cast("string"))
    for name, condition, scope in rules:
        is_violated = _to_condition_column(condition)
        rule_name = rule_name.when(
            is_violated if scope is None else _to_condition_column(scope) & is_violated,
            name,
        )
    return rule_name


def audit_row_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that violate a rule."""
    return with_columns_no_pushdown(
        df, {"rule_broken": first_violated_rule(rules)}
    ).filter("rule_broken IS NOT NULL")


def audit_json(df: DataFrame, column: str, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows whose JSON violates a rule.

    Rules can reference the parsed value as ``document``, which is null unless it is a JSON object.
    """
    return audit_row_rules(
        with_columns_no_pushdown(df, {"document": json_object(column)}), rules
    )


def audit_edge_rules(
    edges: DataFrame,
    endpoint_cols: tuple[str, str],
    nodes: DataFrame,
    id_col: str,
    class_col: str,
    rules: Sequence[Rule],
) -> DataFrame:
    """Return the edges whose endpoints violate a rule. Ids are compared as strings.

    Rules can reference ``first_known``, ``first_class``, ``second_known``, ``second_class`` and the edge's columns.
    """
    for side, endpoint_col in zip(("first", "second"), endpoint_cols, strict=True):
        node_lookup = nodes.selectExpr(
            f"string(`{id_col}`) AS `{endpoint_col}`", f"`{class_col}` AS {side}_class"
        )
        edges = join_dimension(
            edges,
            node_lookup,
            [endpoint_col],
            [f"{side}_class", f"true AS {side}_known"],
        )
    return audit_row_rules(edges.fillna(False, ["first_known", "second_known"]), rules)


def forbidden_pair_rule(name: str, class_a: str, class_b: str) -> Rule:
    """Build a rule for ``audit_edge_rules`` that forbids edges between two classes, in either direction."""
    first = F.col("first_class")
    second = F.col("second_class")
    return Rule(
        name,
        ((first == class_a) & (second == class_b))
        | ((first == class_b) & (second == class_a)),
    )


def audit_degrees(
    edges: DataFrame, endpoint_cols: tuple[str, str], limits: Sequence[DegreeLimit]
) -> DataFrame:
    """Return the nodes with too many distinct neighbours, as ``node_id`` and ``link_count``."""
    limit_structs = [
        F.struct(
            F.lit(name).alias("rule_broken"),
            F.col(column).alias("node_id"),
            F.lit(max_degree).alias("_most"),
        )
        for name, column, max_degree in limits
    ]
    endpoints = (
        edges.select(*endpoint_cols)
        .dropna()
        .distinct()
        .select(F.inline(F.array(*limit_structs)))
    )
    degrees = endpoints.groupBy("rule_broken", "node_id", "_most").agg(
        F.count("*").alias("link_count")
    )
    return degrees.filter("link_count > _most").drop("_most")


def audit_child_coverage(
    parents: DataFrame,
    children: DataFrame,
    join_key: str,
    measures: dict[str, Column],
    rules: Sequence[Rule],
) -> DataFrame:
    """Return the parents whose aggregated children violate a rule.

    Rules can reference the numeric ``measures``, which default to 0 for parents with no children.
    """
    child_stats = children.groupBy(join_key).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    zero_filled = {name: F.coalesce(name, F.lit(0)) for name in measures}
    return audit_row_rules(
        parents.join(child_stats, join_key, "left").withColumns(zero_filled), rules
    )
