"""Validate a change before deployment by rebuilding only the affected tables in isolation from production."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.operators.checks import (
    check_schema_contract,
    compare_partitioned,
    compare_tables,
)
from slotflow.operators.frames import create_local_df
from slotflow.plans.club import Club
from slotflow.plans.graph import MODELS, fingerprint, upstream
from slotflow.plans.publish import get_table_path
from slotflow.quality.report import QUALITY_REPORT, WAREHOUSE_REPORT, filter_errors
from slotflow.sources.folders import resolve_output_dir
from slotflow.sources.schemas import SOURCES
from slotflow.sources.tables import read_table, read_table_tags
from slotflow.warehouse.build import (
    STORED_TABLES,
    WarehouseBuild,
    group_by_dependency_level,
)

UNCHANGED = "unchanged"
PASSED = "passed"
TOLERATED = "tolerated"
FAILED = "failed"
SKIPPED = "skipped"

_REPORT_SCHEMA = """table_name string, status string, failed_tests string,
    rows_in_both bigint, only_in_production bigint, only_in_rebuild bigint"""
_NOT_COMPARED = (None, None, None)


def find_affected_tables(
    spark: SparkSession,
    production_dir: str,
    config: ClubConfig,
    changed: Sequence[str] = (),
) -> list[str]:
    """Return tables that are missing or defined differently in production, or are in or downstream of ``changed``."""
    if unknown := set(changed).difference(MODELS, SOURCES):
        raise ValueError(f"no such relation: {', '.join(sorted(unknown))}")
    return [
        name
        for name in STORED_TABLES
        if (read_table_tags(spark, get_table_path(production_dir, name)) or {}).get(
            "definition"
        )
        != fingerprint(name, config)
        or not (upstream(name) | {name}).isdisjoint(changed)
    ]


def validate_changes(
    spark: SparkSession,
    source_dir: str,
    production_dir: str,
    scratch_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
    changed: Sequence[str] = (),
    tolerate_known_failures: bool = False,
) -> DataFrame:
    """Rebuild and test the changed tables and their dependants in a scratch directory, without modifying production.

    Changes to library code, config and published schemas are detected automatically. Use ``changed`` to list any other
    relations to rebuild, such as a source with new data.

    A table fails if any error-level test fails, and the run stops at the first failure. With
    ``tolerate_known_failures``, a table is ``tolerated`` instead if no test has more failing rows than in production.
    Returns each table's status and, for rebuilt tables, row diff counts against production.
    """
    scratch_dir = resolve_output_dir(spark, scratch_dir)
    if scratch_dir.rstrip("/") == production_dir.rstrip("/"):
        raise ValueError("the scratch folder must not be the production folder")
    affected = find_affected_tables(spark, production_dir, config, changed)
    reused = {
        name: read_table(spark, get_table_path(production_dir, name))
        for name in STORED_TABLES
        if name not in affected
    }
    known_failures = (
        _read_known_failures(spark, production_dir) if tolerate_known_failures else {}
    )

    build = WarehouseBuild(Club(spark, source_dir, config).using(reused), scratch_dir)
    results = {
        name: (SKIPPED if name in affected else UNCHANGED, None, *_NOT_COMPARED)
        for name in STORED_TABLES
    }
    for name in (
        name for level in group_by_dependency_level(affected) for name in level
    ):
        build.store([name])
        errors = filter_errors(build.test([name, *_get_recomputed_relations(name)]))
        has_regression = any(
            error.failures > known_failures.get((error.check_name, error.target), 0)
            for error in errors
        )
        status = FAILED if has_regression else TOLERATED if errors else PASSED
        diff_counts = _diff_against_production(
            spark,
            get_table_path(production_dir, name),
            get_table_path(scratch_dir, name),
        )
        results[name] = (status, "; ".join(map(str, errors)) or None, *diff_counts)
        if has_regression:
            break
    build.store_reports()
    return create_local_df(
        spark, ((name, *result) for name, result in results.items()), _REPORT_SCHEMA
    )


def _read_known_failures(
    spark: SparkSession, production_dir: str
) -> dict[tuple[str, str], int]:
    reports = (
        read_table(spark, f"{production_dir}/{name}")
        for name in (QUALITY_REPORT, WAREHOUSE_REPORT)
    )
    return {
        (row.check_name, row.target): row.failures or 0
        for report in reports
        for row in report.collect()
    }


def _get_recomputed_relations(name: str) -> set[str]:
    """Return the upstream relations recomputed when ``name`` is rebuilt, stopping at materialized tables."""
    inputs = set(MODELS[name].inputs).intersection(MODELS).difference(STORED_TABLES)
    return inputs.union(*map(_get_recomputed_relations, inputs))


def _diff_against_production(
    spark: SparkSession, production_path: str, rebuilt_path: str
) -> tuple:
    if read_table_tags(spark, production_path) is None:
        return _NOT_COMPARED
    production_df = read_table(spark, production_path)
    rebuilt_df = read_table(spark, rebuilt_path)
    if check_schema_contract(rebuilt_df.schema, production_df.schema):
        return _NOT_COMPARED
    old_df, new_df = (
        read_table(spark, path, labelled=True)
        for path in (production_path, rebuilt_path)
    )
    if (
        partition_columns := set(old_df.columns)
        .intersection(new_df.columns)
        .difference(rebuilt_df.columns)
    ):
        return tuple(compare_partitioned(old_df, new_df, *partition_columns).first())
    return tuple(compare_tables(production_df, rebuilt_df).first())
