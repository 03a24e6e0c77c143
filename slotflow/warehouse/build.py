"""Deployment job that builds, tests and writes the star schema."""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from enum import Enum
from functools import partial
from graphlib import TopologicalSorter
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.operators.frames import create_local_df
from slotflow.plans.club import Club
from slotflow.plans.graph import (
    MEMBER_HISTORY,
    QUARANTINE,
    draws_on,
    fingerprint,
    upstream,
)
from slotflow.plans.publish import (
    open_table,
    replace_table,
    get_table_path,
    with_stored_weather,
)
from slotflow.plans.schemas import TABLE_CONTRACTS
from slotflow.quality.freshness import store_freshness
from slotflow.quality.keys import (
    NOT_NULL,
    UNIQUE,
    build_key_results,
    compute_key_profile,
    profile_published_table,
)
from slotflow.quality.report import (
    WAREHOUSE_REPORT,
    DataTestError,
    CheckResult,
    count_failures,
    filter_errors,
    build_row_conditions,
    store_report,
    update_report,
)
from slotflow.quality.sources import (
    build_drift_results,
    find_drifted_sources,
    run_source_tests,
    store_source_report,
)
from slotflow.quality.suite import DATA_TESTS, DataTest
from slotflow.session import map_concurrently, run_concurrently, run_dag
from slotflow.sources.folders import resolve_output_dir
from slotflow.sources.schemas import RAW_DUMPS, REQUIRED_COLUMNS
from slotflow.sources.tables import (
    Audit,
    SchemaDriftError,
    StoredTable,
    read_table,
    read_table_tags,
)
from slotflow.warehouse.loads import (
    INCREMENTAL_LOADERS,
    extend_member_history,
    load_fact,
)

logger = logging.getLogger(__name__)

# All tables a build materializes. Raw bookings are parsed and deduplicated once, then reused downstream.
STORED_TABLES = (
    "staged_bookings",
    "bookings",
    *TABLE_CONTRACTS,
    MEMBER_HISTORY,
    *QUARANTINE,
)
_TESTED_TABLES = {
    *TABLE_CONTRACTS,
    MEMBER_HISTORY,
    *(test.table for test in DATA_TESTS),
}
_HISTORY_KEY = ("member_id", "valid_from")
# A full build derives hourly weather from the stored readings to avoid parsing and ranking them again.
_WEATHER = "fct_weather"
_HOURLY_USAGE = "fct_hourly_weather_usage"

# Presets for blocking tests: uniqueness and not-null tests on sources and tables, or all tests.
KEY_TESTS = (UNIQUE, NOT_NULL)
ALL_TESTS = (*KEY_TESTS, *dict.fromkeys(test.check_name for test in DATA_TESTS))

ACCEPTED = "published"
REJECTED = "rejected"
SKIPPED = "skipped"
BUILD_RESULT_SCHEMA = (
    "table_name string, outcome string, blocked_by string, failures bigint"
)


class TableBuildResult(NamedTuple):
    """A table's build outcome, the upstream source or table that blocked it, and its blocking failure count."""

    table_name: str
    outcome: str
    blocked_by: str | None = None
    failures: int | None = None


class LoadMode(Enum):
    """Load strategy for the four incremental fact tables. The member history is extended in every mode."""

    REPLACE = "replace"
    INCREMENTAL = "incremental"
    FULL_REFRESH = "full refresh"


def group_by_dependency_level(tables: Iterable[str]) -> list[list[str]]:
    """Group tables into topological levels, each depending only on earlier levels."""
    tables = list(tables)
    sorter = TopologicalSorter(
        {name: upstream(name).intersection(tables) for name in tables}
    )
    sorter.prepare()
    levels = []
    while sorter.is_active():
        levels.append(sorted(sorter.get_ready(), key=tables.index))
        sorter.done(*levels[-1])
    return levels


class WarehouseBuild:
    """A single build into a warehouse directory. Materialized tables are read back instead of recomputed.

    Args:
        run_id: Run identifier. Restarting with the same ID skips tables that were already completed.
        blocking: Names of the tests whose errors block publishing. A table that fails one is rejected before it
            replaces the published version. Tables downstream of a failing table or source are skipped.
    """

    def __init__(
        self,
        club: Club,
        target_dir: str,
        mode: LoadMode = LoadMode.REPLACE,
        run_id: str | None = None,
        blocking: Collection[str] = (),
    ) -> None:
        if unknown := set(blocking).difference(ALL_TESTS):
            raise ValueError(f"no such test: {', '.join(sorted(unknown))}")
        self.club = club
        self.target_dir = target_dir
        self.mode = mode
        self.run_id = run_id
        self.blocking = blocking
        self.profiles: dict[str, Row] = {}
        self.verdicts: dict[str, TableBuildResult] = {}
        self._outcomes: dict[str, list[CheckResult]] = {}
        self._counts: dict[str, list[int] | None] = {}
        self._failed: list[CheckResult] = []
        self._lock = Lock()

    def run(self, only: Sequence[str] | None = None, strict: bool = False) -> list[str]:
        """Write the tables and the table and source reports, and return the names of the tables written.

        Source files with schema drift are listed in ``source_report``. If blocking tests are configured, tables
        downstream of a drifted source are skipped. Otherwise ``SchemaDriftError`` is raised before any table is written.

        Args:
            only: Build only these tables and their upstream dependencies.
            strict: Treat all tests as blocking, and raise ``DataTestError`` at the end if any reported an error.
        """
        spark = self.club.spark
        tables = _with_upstream_tables(only)
        self.blocking = ALL_TESTS if strict else self.blocking
        relations = set(tables).union(*map(upstream, tables))
        drifted = find_drifted_sources(
            self.club, sorted(relations.intersection(REQUIRED_COLUMNS))
        )
        readable = {
            name
            for name in relations
            if drifted.keys().isdisjoint({name, *upstream(name)})
        }

        steps = {
            "tables": partial(self._build, tables, readable),
            "sources": partial(self._test_sources, readable, drifted),
        }
        if self.blocking or drifted:
            steps.pop("sources")()
        if drifted and not self.blocking:
            raise SchemaDriftError(
                {
                    file: drift
                    for error in drifted.values()
                    for file, drift in error.places.items()
                }
            )
        if only is None:
            steps["freshness"] = partial(
                store_freshness, self.club, self.target_dir, unreadable=drifted
            )
        run_concurrently(spark, **steps)
        if strict and self._failed:
            raise DataTestError(
                self._failed,
                self._tables_that_were(SKIPPED),
                self._tables_that_were(REJECTED),
            )
        return self._tables_that_were(ACCEPTED)

    def store(self, tables: Sequence[str]) -> None:
        """Write mutually independent tables concurrently."""
        written = map_concurrently(self.club.spark, self._write_unless_rejected, tables)
        with self._lock:
            self.club = self.club.using(
                {name: df for name, df in written.items() if df is not None}
            )

    def test(self, relations: Iterable[str]) -> list[CheckResult]:
        """Test the relations not yet tested in this run. Published tables must be written first."""
        club = self.club
        untested = sorted(
            set(relations).difference(self._outcomes).intersection(_TESTED_TABLES)
        )
        results_by_relation = map_concurrently(
            club.spark, lambda name: self._test(club, name), untested
        )
        return [
            result for results in results_by_relation.values() for result in results
        ]

    def store_reports(self) -> None:
        results = [
            result
            for table_results in self._outcomes.values()
            for result in table_results
        ]
        write_report = partial(store_report, self.club.spark, self.target_dir)
        run_concurrently(
            self.club.spark,
            of_data=partial(
                write_report,
                [result for result in results if result.check_name not in KEY_TESTS],
            ),
            of_keys=partial(
                write_report,
                [result for result in results if result.check_name in KEY_TESTS],
                WAREHOUSE_REPORT,
            ),
        )

    def _build(self, tables: Sequence[str], relations: Collection[str]) -> None:
        """Write each table as soon as its inputs are written and any blocking tests on them have finished."""
        spark = self.club.spark
        relations_to_test = sorted(_TESTED_TABLES.intersection(relations))

        def store(name: str) -> None:
            self.store([name] if self._may_build(name) else [])

        def test(name: str) -> None:
            if (
                {name, *upstream(name)}
                .intersection(tables)
                .issubset(self._tables_that_were(ACCEPTED))
            ):
                self.test([name])

        def get_dependencies(step: Callable[[str], None], name: str) -> list[tuple]:
            inputs = (
                {name, *upstream(name)}
                if step is test
                else draws_on(name) if self.blocking else upstream(name)
            )
            inputs = inputs.union(
                [_WEATHER]
                if name == _HOURLY_USAGE and self.mode is LoadMode.REPLACE
                else ()
            )
            inputs_to_test = (
                inputs.intersection(relations_to_test)
                if step is store and self.blocking
                else ()
            )
            return [
                *((store, table) for table in inputs.intersection(tables)),
                *((test, table) for table in inputs_to_test),
            ]

        steps = [
            *((store, name) for name in tables),
            *((test, name) for name in relations_to_test),
        ]
        run_dag(
            spark,
            lambda step: step[0](step[1]),
            {step: get_dependencies(*step) for step in steps},
        )
        report = StoredTable(
            spark, f"{self.target_dir}/build_report", BUILD_RESULT_SCHEMA
        )
        update_build_report = partial(
            update_report, report, list(self.verdicts.values()), lambda row: row[0]
        )
        run_concurrently(spark, tests=self.store_reports, verdicts=update_build_report)

    def _tables_that_were(self, outcome: str) -> list[str]:
        return [
            name
            for name in STORED_TABLES
            if name in self.verdicts and self.verdicts[name].outcome == outcome
        ]

    def _may_build(self, name: str) -> bool:
        """Return whether a table can be built, marking it as skipped if an upstream failure blocks it.

        A quarantine table is written whenever its source is readable, since it matters most when that fails a test.
        """
        errors = [
            error
            for error in self._failed
            if name not in QUARANTINE or error.check_name not in ALL_TESTS
        ]
        dependencies = draws_on(name).union(
            RAW_DUMPS if "export_files" in upstream(name) else ()
        )
        if blockers := dependencies.intersection(error.table for error in errors):
            logger.warning("%s is not built, because of %s", name, min(blockers))
            self.verdicts[name] = TableBuildResult(name, SKIPPED, min(blockers))
        return not blockers

    def _test_sources(
        self, readable: set[str], drifted: Mapping[str, SchemaDriftError]
    ) -> None:
        drift_results = build_drift_results(drifted)
        test_results = run_source_tests(
            self.club, sorted(readable.intersection(REQUIRED_COLUMNS))
        )
        self._failed += [*drift_results, *self._blocking_errors(test_results)]
        store_source_report(
            self.club.spark, self.target_dir, drift_results | test_results
        )

    def _test(self, club: Club, name: str) -> list[CheckResult]:
        """Run one relation's tests, reusing any failure counts collected during the write."""
        tests = _get_table_tests(name)
        counts = self._counts.get(name)
        results = []
        num_not_null_columns = (
            len(TABLE_CONTRACTS[name].not_null) if name in TABLE_CONTRACTS else 0
        )

        def run_data_tests() -> None:
            try:
                results.extend(
                    count_failures(
                        club, tests, counts and counts[num_not_null_columns:]
                    )
                    if tests
                    else ()
                )
            except SchemaDriftError:
                not_run = ((test, target) for test in tests for target in test.targets)
                results.extend(
                    CheckResult(name, test.check_name, target, test.severity, None)
                    for test, target in not_run
                )

        def run_key_tests() -> None:
            if name in TABLE_CONTRACTS:
                self.profiles[name] = profile_published_table(
                    club[name], name, counts and counts[:num_not_null_columns]
                )
                results.extend(build_key_results(name, self.profiles[name]))
            elif name == MEMBER_HISTORY:
                self.profiles[name] = compute_key_profile(club[name], _HISTORY_KEY)

        run_concurrently(club.spark, data=run_data_tests, keys=run_key_tests)
        self._outcomes[name] = results
        self._failed.extend(self._blocking_errors(results))
        return results

    def _blocking_errors(self, results: Iterable[CheckResult]) -> list[CheckResult]:
        return [
            error
            for error in filter_errors(results)
            if error.check_name in self.blocking
        ]

    def _audit(self, name: str) -> Audit:
        """Build an audit that counts failing rows on write and, if any tests block, runs the rest before publishing."""

        def validate(df: DataFrame, counts: list[int] | None) -> None:
            self._counts[name] = counts
            if self.blocking and (
                errors := self._blocking_errors(
                    self._test(self.club.using({name: df}), name)
                )
            ):
                raise DataTestError(errors)

        null_conditions = map(F.isnull, TABLE_CONTRACTS[name].not_null)
        return Audit(
            [
                *null_conditions,
                *build_row_conditions(
                    _get_table_tests(name), self.club.config
                ).values(),
            ],
            validate,
        )

    def _write_unless_rejected(self, name: str) -> DataFrame | None:
        try:
            df = self._write(name)
        except DataTestError as exc:
            logger.warning("%s is not published: %s", name, exc)
            del self.profiles[name]
            self.verdicts[name] = TableBuildResult(
                name, REJECTED, None, sum(error.failures or 0 for error in exc.errors)
            )
            return None
        self.verdicts[name] = TableBuildResult(name, ACCEPTED, None, 0)
        return df

    def _write(self, name: str) -> DataFrame:
        config = self.club.config
        tags = {
            "definition": fingerprint(name, config),
            "as_of": config.as_of.isoformat(),
            "mode": self.mode.value,
        }
        table = open_table(
            self.club.spark, self.target_dir, name, tags | {"run": self.run_id or ""}
        )
        if self.run_id and table.is_current:
            logger.info("%s was already stored by run %s", name, self.run_id)
            return table.read()
        logger.info("writing %s", name)
        table.audit = self._audit(name) if name in TABLE_CONTRACTS else None
        if name == MEMBER_HISTORY:
            return extend_member_history(self.club, table)
        if name in INCREMENTAL_LOADERS and self.mode is not LoadMode.REPLACE:
            return load_fact(
                self.club, name, table, full_refresh=self.mode is LoadMode.FULL_REFRESH
            )
        use_stored_weather = (
            name == _HOURLY_USAGE and _WEATHER in self._tables_that_were(ACCEPTED)
        )
        return replace_table(
            with_stored_weather(self.club) if use_stored_weather else self.club,
            name,
            table,
        )


def _get_table_tests(name: str) -> list[DataTest]:
    return [test for test in DATA_TESTS if test.table == name]


def _with_upstream_tables(only: Sequence[str] | None) -> list[str]:
    """Return the selected tables, their materialized upstream tables, and their sources' quarantine tables."""
    if only is None:
        return list(STORED_TABLES)
    if unknown := set(only).difference(STORED_TABLES):
        raise ValueError(f"no such table: {', '.join(sorted(unknown))}")
    required = set(only).union(*map(upstream, only))
    required |= set() if required.isdisjoint(RAW_DUMPS) else {"export_files"}
    return [
        name
        for name in STORED_TABLES
        if name in required or (name in QUARANTINE and upstream(name) <= required)
    ]


def get_table_counts(spark: SparkSession, profiles: Mapping[str, Row]) -> DataFrame:
    """Return each stored table's row count and distinct key count from its key profile."""
    counts = (
        (name, profile.row_count, profile.key_count)
        for name, profile in sorted(profiles.items())
    )
    return create_local_df(
        spark, counts, "table_name string, row_count bigint, key_count bigint"
    )


def register_views(spark: SparkSession, target_dir: str) -> list[str]:
    """Register the tables in a warehouse directory as temp views for ``spark.sql`` and return their names.

    Date-partitioned fact tables expose their ``month`` column so queries can use partition pruning.
    """
    paths = {
        name: get_table_path(target_dir, name)
        for name in (*TABLE_CONTRACTS, MEMBER_HISTORY)
    }
    existing_tables = [
        name for name, path in paths.items() if read_table_tags(spark, path) is not None
    ]
    for name in existing_tables:
        read_table(spark, paths[name], labelled=True).createOrReplaceTempView(name)
    return existing_tables


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
    only: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build, test and write the star schema, and return the row and key counts of its published tables.

    See ``WarehouseBuild.run`` for ``only`` and ``strict``. Without ``strict``, test failures are recorded but do not
    block the build.
    """
    build = WarehouseBuild(
        Club(spark, source_dir, config), resolve_output_dir(spark, target_dir)
    )
    build.run(only, strict)
    return get_table_counts(
        spark,
        {
            name: profile
            for name, profile in build.profiles.items()
            if name in TABLE_CONTRACTS
        },
    )
