"""Validate required values in the raw sources before building downstream tables."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from slotflow.plans.club import Club
from slotflow.quality.keys import NOT_NULL, UNIQUE, compute_key_profile
from slotflow.quality.report import (
    DataTestError,
    CheckResult,
    filter_errors,
    update_report,
)
from slotflow.quality.suite import ERROR
from slotflow.session import map_concurrently
from slotflow.sources.folders import resolve_output_dir
from slotflow.sources.landing import LAYOUTS, delivered_rows
from slotflow.sources.schemas import RAW_DUMPS, REQUIRED_COLUMNS
from slotflow.sources.tables import SchemaDriftError, StoredTable

DECLARED_COLUMNS = "declared_columns"

_REPORT_SCHEMA = (
    "check_name string, target string, row_count bigint, failures bigint, status string"
)


def find_drifted_sources(
    club: Club, sources: Iterable[str]
) -> dict[str, SchemaDriftError]:
    """Return the error for each source that is unreadable because a declared column is missing or changed type."""

    def get_drift_error(source: str) -> SchemaDriftError | None:
        try:
            club[source]
        except SchemaDriftError as error:
            return error
        return None

    return {
        source: error
        for source, error in map_concurrently(
            club.spark, get_drift_error, sources
        ).items()
        if error
    }


def build_drift_results(
    drift_errors: Mapping[str, SchemaDriftError],
) -> dict[CheckResult, None]:
    """Build a failed result per drifted file, counting its drifted columns. Row counts are ``None`` as no rows were read."""
    return dict.fromkeys(
        CheckResult(source, DECLARED_COLUMNS, f"{source}: {file}", ERROR, len(drift))
        for source, error in drift_errors.items()
        for file, drift in error.places.items()
    )


def run_source_tests(club: Club, sources: Iterable[str]) -> dict[CheckResult, int]:
    """Test the sources and map each result to its source's row count. Only raw dump IDs are checked for uniqueness."""

    def profile_source(source: str):
        return compute_key_profile(
            club[source],
            REQUIRED_COLUMNS[source] if source in RAW_DUMPS else (),
            REQUIRED_COLUMNS[source],
        )

    outcomes = {}
    for source, profile in map_concurrently(
        club.spark, profile_source, sources
    ).items():
        for column in REQUIRED_COLUMNS[source]:
            failures = {NOT_NULL: profile.nulls[column]} | (
                {UNIQUE: profile.repeated_keys} if source in RAW_DUMPS else {}
            )
            for check_name, count in failures.items():
                outcomes[
                    CheckResult(source, check_name, f"{source}.{column}", ERROR, count)
                ] = profile.row_count
    return outcomes


def store_source_report(
    spark: SparkSession, target_dir: str, outcomes: Mapping[CheckResult, int | None]
) -> DataFrame:
    """Upsert the outcomes by source. Sources skipped by a partial build keep their previous results."""
    rows = [
        (
            outcome.check_name,
            outcome.target,
            row_count,
            outcome.failures,
            outcome.status,
        )
        for outcome, row_count in outcomes.items()
    ]
    table = StoredTable(spark, f"{target_dir}/source_report", _REPORT_SCHEMA)
    return update_report(table, rows, lambda row: re.match(r"\w+", row[1])[0])


def check_raw_sources(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Test all 13 sources, including rows from delivered exports, then store and return ``source_report``.

    Raises ``SchemaDriftError`` if a declared column is missing from a source or has a different type. Check the
    result with ``has_errors``, or set ``strict`` to raise ``DataTestError`` on errors after storing it.
    """
    club = Club(spark, source_dir)
    combined_sources = {
        source: club[source].unionByName(delivered_rows(spark, source_dir, source))
        for source in LAYOUTS
    }
    outcomes = run_source_tests(club.using(combined_sources), REQUIRED_COLUMNS)
    report = store_source_report(spark, resolve_output_dir(spark, target_dir), outcomes)
    if strict and filter_errors(outcomes):
        raise DataTestError(filter_errors(outcomes))
    return report
