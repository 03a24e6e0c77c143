"""Validate stored warehouse tables to detect corruption that rebuilding from the sources would not reveal."""

import logging
from collections.abc import Callable
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from slotflow.plans.club import Club
from slotflow.plans.schemas import TABLE_CONTRACTS
from slotflow.quality.keys import build_key_results, profile_published_table
from slotflow.quality.report import (
    WAREHOUSE_REPORT,
    CheckResult,
    count_failures,
    store_report,
)
from slotflow.quality.suite import DATA_TESTS
from slotflow.session import Result, map_concurrently
from slotflow.sources.tables import read_table

logger = logging.getLogger(__name__)

_WAREHOUSE_ONLY_CHECKS = (
    "check_foreign_keys",
    "check_member_references",
    "check_day_totals",
    "check_court_coverage",
)


class _StoredClub(Club):
    """A ``Club`` that reads its relations from a warehouse directory instead of deriving them."""

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.source_dir}/{name}")

    def is_given(self, name: str) -> bool:
        return True


def check_stored_warehouse(
    spark: SparkSession, warehouse_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Test the keys, required values, referential integrity and timeline totals of the 19 warehouse tables.

    Needs no raw sources and modifies no tested table. A test on a missing or unreadable table is an error with null
    ``failures``. Writes ``warehouse_report``, by default to ``warehouse_dir``; check it with ``has_errors``.
    """
    club = _StoredClub(spark, warehouse_dir)

    def run_table_tests(name: str) -> list[CheckResult]:
        outcomes = build_key_results(
            name, _run_if_readable(lambda: profile_published_table(club[name], name))
        )
        for test in DATA_TESTS:
            if test.table == name and test.check_name in _WAREHOUSE_ONLY_CHECKS:
                unreadable_outcomes = [
                    CheckResult(name, test.check_name, target, test.severity, None)
                    for target in test.targets
                ]
                outcomes += (
                    _run_if_readable(lambda test=test: count_failures(club, [test]))
                    or unreadable_outcomes
                )
        return outcomes

    outcomes = chain.from_iterable(
        map_concurrently(spark, run_table_tests, TABLE_CONTRACTS).values()
    )
    return store_report(
        spark, report_dir or warehouse_dir, list(outcomes), WAREHOUSE_REPORT
    )


def _run_if_readable(test: Callable[[], Result]) -> Result | None:
    try:
        return test()
    except (OSError, PySparkException, Py4JJavaError) as error:
        logger.error(
            "a test could not read its table: %s", str(error).partition("\n\tat ")[0]
        )
        return None
