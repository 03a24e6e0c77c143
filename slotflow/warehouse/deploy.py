"""Write-audit-publish deployment: a table replaces its published version only after passing its tests."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.operators.frames import create_local_df
from slotflow.plans.club import Club
from slotflow.plans.publish import open_table
from slotflow.plans.schemas import TABLE_CONTRACTS
from slotflow.quality.keys import compute_key_profile
from slotflow.session import map_concurrently
from slotflow.warehouse.build import (
    ACCEPTED,
    KEY_TESTS,
    BUILD_RESULT_SCHEMA,
    WarehouseBuild,
)


def publish_after_tests(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    config: ClubConfig = DEFAULTS,
    blocking: Collection[str] = KEY_TESTS,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Rebuild the warehouse tables and publish those that pass the ``blocking`` tests.

    A table is ``skipped`` if it depends on a rejected table or on a source that fails a blocking test; ``blocked_by``
    is the first such name alphabetically. Otherwise it is staged and tested without being visible to readers, then
    ``rejected`` or ``published``. A skipped or rejected table keeps its existing rows unchanged, and is published by a
    later run once the sources are fixed.

    Returns each table's ``outcome``, the ``failures`` from its own blocking tests, and its current ``row_count`` and
    ``key_count``. Use ``has_unpublished_tables`` for the overall result. All tests are recorded, blocking or not.
    """
    return deploy(Club(spark, source_dir, config), target_dir, blocking, only)


def deploy(
    club: Club,
    target_dir: str,
    blocking: Collection[str] = KEY_TESTS,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Like ``publish_after_tests``, but takes a ``Club``, whose sources may be supplied as DataFrames."""
    build = WarehouseBuild(club, target_dir, blocking=blocking)
    build.run(only)

    def build_report_row(name: str) -> tuple:
        table = open_table(club.spark, target_dir, name)
        profile = build.profiles.get(name) or compute_key_profile(
            table.read(), TABLE_CONTRACTS[name].key
        )
        return *build.verdicts[name], profile.row_count, profile.key_count

    report_rows = map_concurrently(
        club.spark,
        build_report_row,
        sorted(build.verdicts.keys() & TABLE_CONTRACTS.keys()),
    )
    return create_local_df(
        club.spark,
        report_rows.values(),
        f"{BUILD_RESULT_SCHEMA}, row_count bigint, key_count bigint",
    )


def has_unpublished_tables(report: DataFrame) -> bool:
    """Return whether a deployment rejected or skipped any table."""
    return not report.filter(F.col("outcome") != ACCEPTED).isEmpty()
