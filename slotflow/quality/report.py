"""Run the data tests and report whether their results fail a build."""

from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.operators.frames import create_local_df, union_by_name
from slotflow.plans.club import Club
from slotflow.plans.graph import upstream
from slotflow.quality.suite import DATA_TESTS, ERROR, PASS, DataTest, get_rows_to_test
from slotflow.session import map_concurrently, run_concurrently
from slotflow.sources.folders import materialized, resolve_output_dir
from slotflow.sources.tables import StoredTable

# Report names for tests on derived data and on stored tables, respectively.
QUALITY_REPORT = "quality_report"
WAREHOUSE_REPORT = "warehouse_report"

_REPORT_SCHEMA = (
    "check_name string, target string, severity string, failures bigint, status string"
)


class CheckResult(NamedTuple):
    """Result of one test on ``table``. ``failures`` is ``None`` if the test could not run, which is always an error."""

    table: str
    check_name: str
    target: str
    severity: str
    failures: int | None

    @property
    def status(self) -> str:
        return (
            ERROR if self.failures is None else self.severity if self.failures else PASS
        )

    def __str__(self) -> str:
        return f"{self.check_name} on {self.target or self.table}: {self.failures} rows"


class DataTestError(RuntimeError):
    """Raised when error-level data tests fail in a strict run. Lists any ``rejected`` and ``skipped`` tables."""

    def __init__(
        self,
        errors: Sequence[CheckResult],
        skipped: Sequence[str] = (),
        rejected: Sequence[str] = (),
    ) -> None:
        tables_by_status = {"not published": rejected, "not built": skipped}
        summaries = (
            f"{status}: {', '.join(tables)}"
            for status, tables in tables_by_status.items()
            if tables
        )
        super().__init__("; ".join([*map(str, errors), *summaries]))
        self.errors = list(errors)
        self.skipped = list(skipped)
        self.rejected = list(rejected)


def run_tests(club: Club, tests: Sequence[DataTest] = DATA_TESTS) -> list[CheckResult]:
    """Count each test's failures. Tests on the same relation run in one query so they can reuse shuffles."""

    def run_table_tests(table: str) -> list[CheckResult]:
        return count_failures(club, [test for test in tests if test.table == table])

    outcomes = map_concurrently(
        club.spark, run_table_tests, dict.fromkeys(test.table for test in tests)
    )
    return list(chain.from_iterable(outcomes.values()))


def build_row_conditions(
    tests: Sequence[DataTest], config: ClubConfig
) -> dict[tuple[int, str], Column]:
    """Return the failure conditions of the row-level tests, keyed by test index and target."""
    return {
        (index, target): is_failing
        for index, test in enumerate(tests)
        if test.conditions
        for target, is_failing in zip(
            test.targets, test.conditions(config), strict=True
        )
    }


def count_failures(
    club: Club,
    tests: Sequence[DataTest],
    precomputed_counts: Sequence[int] | None = None,
) -> list[CheckResult]:
    """Run a relation's tests as one query. Row-level tests share one scan, or use ``precomputed_counts`` if given."""
    conditions = build_row_conditions(tests, club.config)
    failure_counts = (
        {}
        if precomputed_counts is None
        else dict(zip(conditions, precomputed_counts, strict=True))
    )
    count_exprs = [
        F.struct(
            F.lit(index).alias("test"),
            F.lit(target).alias("target"),
            F.count_if(is_failing).alias("count"),
        )
        for (index, target), is_failing in conditions.items()
        if precomputed_counts is None
    ]
    count_dfs = (
        [get_rows_to_test(club, tests[0].table).select(F.inline(F.array(*count_exprs)))]
        if count_exprs
        else []
    )
    failure_dfs = [
        test.failures(club).selectExpr(
            f"{index} AS test", "target" if test.columns else "'' AS target"
        )
        for index, test in enumerate(tests)
        if not test.conditions
    ]
    count_dfs += (
        [union_by_name(failure_dfs).groupBy("test", "target").count()]
        if failure_dfs
        else []
    )
    failure_counts |= {
        (index, target): count
        for index, target, count in (
            union_by_name(count_dfs).collect() if count_dfs else ()
        )
    }
    return [
        CheckResult(
            test.table,
            test.check_name,
            target,
            test.severity,
            failure_counts.get((index, target), 0),
        )
        for index, test in enumerate(tests)
        for target in test.targets
    ]


def filter_errors(outcomes: Iterable[CheckResult]) -> list[CheckResult]:
    """Return the results with error status. Warnings never fail a run."""
    return [outcome for outcome in outcomes if outcome.status == ERROR]


def store_report(
    spark: SparkSession,
    target_dir: str,
    outcomes: Sequence[CheckResult],
    name: str = QUALITY_REPORT,
) -> DataFrame:
    """Upsert the outcomes into the report. Tests skipped by a partial build keep their previous result."""
    rows = [
        (o.check_name, o.target, o.severity, o.failures, o.status) for o in outcomes
    ]
    return update_report(
        StoredTable(spark, f"{target_dir}/{name}", _REPORT_SCHEMA),
        rows,
        lambda row: row[:2],
    )


def update_report(
    table: StoredTable, lines: Sequence[tuple], subject: Callable[[tuple], object]
) -> DataFrame:
    """Upsert ``lines`` into a small report, using ``subject`` as the key function, and return the stored report."""
    updated_keys = set(map(subject, lines))
    existing_df = table.read()
    unchanged_rows = [
        row
        for row in (existing_df.collect() if table.exists else ())
        if subject(row) not in updated_keys
    ]
    return table.replace(
        create_local_df(
            table.spark, [*unchanged_rows, *lines], existing_df.schema.toDDL()
        ).coalesce(1)
    )


def has_errors(report: DataFrame) -> bool:
    """Return whether a quality or freshness report contains an error-level failure."""
    return not report.filter(F.col("status") == ERROR).isEmpty()


def quality_report(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Run every data test, then store and return a report of failure counts and statuses.

    Check the result with ``has_errors``, or set ``strict`` to raise ``DataTestError`` on errors after storing it.
    """
    club = Club(spark, source_dir, config)
    outcomes: list[CheckResult] = []
    booking_tests = [
        test for test in DATA_TESTS if "staged_bookings" in upstream(test.table)
    ]

    def run_booking_tests() -> None:
        """Run the booking tests on materialized inputs, so bookings are parsed and deduplicated only once."""
        with materialized(club["readable_bookings"]) as readable_bookings:
            materialized_club = club.using({"readable_bookings": readable_bookings})
            with materialized(materialized_club["bookings"]) as bookings:
                outcomes.extend(
                    run_tests(
                        materialized_club.using({"bookings": bookings}), booking_tests
                    )
                )

    other_tests = [test for test in DATA_TESTS if test not in booking_tests]
    run_concurrently(
        spark,
        bookings=run_booking_tests,
        others=lambda: outcomes.extend(run_tests(club, other_tests)),
    )
    report = store_report(spark, resolve_output_dir(spark, target_dir), outcomes)
    if strict and filter_errors(outcomes):
        raise DataTestError(filter_errors(outcomes))
    return report
