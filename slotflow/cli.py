"""Command-line interface: ``python -m slotflow <command>``. Exits with 1 if invalid data aborts or fails a command."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.jobs import JOBS
from slotflow.plans.club import Club
from slotflow.quality.drift import incremental_drift
from slotflow.quality.report import DataTestError, has_errors
from slotflow.quality.sources import check_raw_sources
from slotflow.quality.stored import check_stored_warehouse
from slotflow.reports.dashboard import publish_dashboard_feed
from slotflow.session import get_session
from slotflow.sources.exports import ExportLayout, read_export_folder
from slotflow.sources.inference import ingest_with_inferred_schema
from slotflow.sources.landing import (
    LAYOUTS,
    BadDeliveryError,
    land_csv_file,
    land_exports,
)
from slotflow.sources.reload import has_failed_deliveries, reload_raw_sources
from slotflow.sources.tables import SchemaDriftError, read_table
from slotflow.streaming import bookings, finance, members, weather
from slotflow.streaming.inbox import Inbox
from slotflow.warehouse.backfill import backfill_facts
from slotflow.warehouse.build import (
    ALL_TESTS,
    KEY_TESTS,
    STORED_TABLES,
    build_warehouse,
    register_views,
)
from slotflow.warehouse.changes import FAILED, validate_changes
from slotflow.warehouse.compaction import TARGET_FILE_BYTES, compact_closed_months
from slotflow.warehouse.deploy import has_unpublished_tables, publish_after_tests
from slotflow.warehouse.refresh import RefreshRun, refresh_warehouse

_MAX_DISPLAY_ROWS = 100

_STREAMS = {
    "booking_exports": bookings.start_booking_exports,
    "reservations": bookings.start_reservations,
    "daily_court_stats": bookings.start_daily_court_stats,
    "rain_spells": weather.start_rain_spells,
    "member_changes": members.start_member_changes,
    "invoice_lines": finance.start_invoice_lines,
    "shop_revenue": finance.start_shop_revenue,
}


def _filter_supported_kwargs(func: Callable, **kwargs: object) -> dict[str, object]:
    return {
        name: value
        for name, value in kwargs.items()
        if name in inspect.signature(func).parameters
    }


def _write_or_show(df: DataFrame, output_dir: str | None = None) -> None:
    """Write the DataFrame as Parquet to a new directory, or show its first rows if no directory is given."""
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _land(spark: SparkSession, args: argparse.Namespace, _: ClubConfig) -> int:
    if args.large_file:
        path = args.large_file
        land_csv_file(
            spark,
            path,
            args.source,
            args.target_dir,
            args.separator,
            args.strict,
            salvage=args.salvage,
        )
    else:
        land_exports(spark, args.source_dir, args.source, args.target_dir, args.strict)
    ledger_df = read_table(spark, f"{args.target_dir}/ledger/{args.source}")
    totals = (F.sum(name).alias(name) for name in ("rows_loaded", "rows_rejected"))
    _write_or_show(
        ledger_df.groupBy("status").agg(F.count("*").alias("files"), *totals)
    )
    return 0


def _reload(spark: SparkSession, args: argparse.Namespace, _: ClubConfig) -> int:
    report_df = reload_raw_sources(spark, args.source_dir, args.target_dir, args.strict)
    _write_or_show(
        report_df.orderBy(F.desc("bad_files"), "source_name", "venue_id"), args.output
    )
    return int(has_failed_deliveries(report_df))


def _infer(spark: SparkSession, args: argparse.Namespace, _: ClubConfig) -> int:
    layout = LAYOUTS.get(args.name, ExportLayout())
    pii_headers = (*layout.personal_headers, *args.drop)
    layout = replace(
        layout,
        separator=args.separator or layout.separator,
        personal_headers=pii_headers,
        has_workbooks=True,
    )
    _write_or_show(
        ingest_with_inferred_schema(
            read_export_folder(spark, args.source_dir),
            args.name,
            args.target_dir,
            layout,
        ),
        args.output,
    )
    return 0


def _deploy(spark: SparkSession, args: argparse.Namespace, config: ClubConfig) -> int:
    report_df = publish_after_tests(
        spark, args.source_dir, args.target_dir, config, args.blocking, args.only
    )
    _write_or_show(report_df)
    return int(has_unpublished_tables(report_df))


def _backfill(spark: SparkSession, args: argparse.Namespace, config: ClubConfig) -> int:
    report_df = backfill_facts(
        spark, args.source_dir, args.target_dir, args.first, args.last, config
    )
    _write_or_show(
        (
            report_df
            if args.output
            else report_df.filter("inserted_rows + updated_rows + deleted_rows > 0")
        ),
        args.output,
    )
    return 0


def _compact(spark: SparkSession, args: argparse.Namespace, config: ClubConfig) -> int:
    target_bytes = args.file_bytes or config.compact_to_bytes or TARGET_FILE_BYTES
    _write_or_show(
        compact_closed_months(spark, f"{args.target_dir}/{args.table}", target_bytes)
    )
    return 0


def _build(spark: SparkSession, args: argparse.Namespace, config: ClubConfig) -> int:
    _write_or_show(
        build_warehouse(
            spark, args.source_dir, args.target_dir, config, args.only, args.strict
        )
    )
    return 0


def _refresh(spark: SparkSession, args: argparse.Namespace, config: ClubConfig) -> int:
    run = RefreshRun(
        config.as_of, full_refresh=args.full_refresh, run_id=args.run_id, only=args.only
    )
    _write_or_show(
        refresh_warehouse(
            spark, args.source_dir, args.target_dir, config, [run], args.strict
        )
    )
    return 0


def _try(spark: SparkSession, args: argparse.Namespace, config: ClubConfig) -> int:
    dirs = args.source_dir, args.production_dir, args.target_dir
    report_df = validate_changes(
        spark, *dirs, config, args.changed, args.tolerate_known_failures
    )
    _write_or_show(report_df)
    return int(not report_df.filter(F.col("status") == FAILED).isEmpty())


def _test(spark: SparkSession, args: argparse.Namespace, _: ClubConfig) -> int:
    report_df = check_stored_warehouse(spark, args.target_dir)
    _write_or_show(report_df)
    return int(has_errors(report_df))


def _test_sources(spark: SparkSession, args: argparse.Namespace, _: ClubConfig) -> int:
    report_df = check_raw_sources(spark, args.source_dir, args.target_dir)
    _write_or_show(report_df)
    return int(has_errors(report_df))


def _feed(spark: SparkSession, args: argparse.Namespace, config: ClubConfig) -> int:
    _write_or_show(publish_dashboard_feed(spark, args.target_dir, config))
    return 0


def _drift(spark: SparkSession, args: argparse.Namespace, config: ClubConfig) -> int:
    drift_df = incremental_drift(spark, args.source_dir, args.target_dir, config)
    _write_or_show(
        drift_df.orderBy(F.desc("refresh_due"), "table_name", "month"), args.output
    )
    return 0


def _run(spark: SparkSession, args: argparse.Namespace, config: ClubConfig) -> int:
    job = JOBS[args.job]
    _write_or_show(
        job(
            spark,
            args.source_dir,
            **_filter_supported_kwargs(job, target_dir=args.target_dir, config=config),
        ),
        args.output,
    )
    return 0


def _stream(spark: SparkSession, args: argparse.Namespace, config: ClubConfig) -> int:
    start_stream = _STREAMS[args.stream]
    kwargs = _filter_supported_kwargs(start_stream, config=config)
    if start_stream is finance.start_shop_revenue:
        kwargs["products"] = Club(spark, args.source_dir or args.inbox_dir)[
            "dim_products"
        ]
    inbox = Inbox(
        spark, args.inbox_dir, args.every, args.max_files, config.compact_to_bytes
    )
    start_stream(inbox, args.target_dir, **kwargs).awaitTermination()
    return 0


def _sql(spark: SparkSession, args: argparse.Namespace, _: ClubConfig) -> int:
    register_views(spark, args.target_dir)
    _write_or_show(spark.sql(args.query), args.output)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="slotflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, help_text: str, *dir_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=handler)
        for flag in dir_flags:
            subparser.add_argument(flag, required=True)
        subparser.add_argument("--config", help="a TOML file of settings")
        subparser.add_argument(
            "--as-of", type=date.fromisoformat, help="the last day of the calendar"
        )
        return subparser

    io_flags = ("--source-dir", "--target-dir")
    land = add_command(
        "land",
        _land,
        "land export files as a raw table, with a ledger and a quarantine",
        "--target-dir",
    )
    land.add_argument("source", choices=LAYOUTS)
    input_group = land.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--source-dir",
        help="a folder of CSV files and workbooks, each decoded by one task",
    )
    input_group.add_argument(
        "--large-file", help="one CSV file of any size, decoded by many tasks"
    )
    land.add_argument(
        "--separator", help="of the large file, if not the source's usual one"
    )
    land.add_argument(
        "--salvage",
        action="store_true",
        help="load the sound lines that a stray quote in it took in",
    )
    reload = add_command(
        "reload",
        _reload,
        "replace each venue's raw rows by its delivery, all or nothing",
        *io_flags,
    )
    for subparser in (land, reload):
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="one bad file keeps the whole old table",
        )

    infer = add_command(
        "infer",
        _infer,
        "land export files in types inferred from all their records",
        *io_flags,
    )
    infer.add_argument(
        "name",
        help="of the table; that of a known source brings its separator and personal columns",
    )
    infer.add_argument("--separator")
    infer.add_argument(
        "--drop",
        nargs="+",
        default=[],
        metavar="HEADER",
        help="personal columns, exactly spelt",
    )

    build = add_command(
        "build", _build, "build, test and store the star schema", *io_flags
    )
    refresh = add_command(
        "refresh",
        _refresh,
        "bring a stored star schema up to date, or start one",
        *io_flags,
    )
    deploy = add_command(
        "deploy",
        _deploy,
        "rebuild a star schema and publish the tables that pass their tests",
        *io_flags,
    )
    deploy.add_argument(
        "--blocking", nargs="+", choices=ALL_TESTS, default=KEY_TESTS, metavar="TEST"
    )
    for subparser in (build, refresh, deploy):
        subparser.add_argument(
            "--only",
            nargs="+",
            choices=STORED_TABLES,
            metavar="TABLE",
            help="these and what they need",
        )
    for subparser in (build, refresh):
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="a failed test holds back its table and its dependants",
        )
    refresh.add_argument(
        "--full-refresh", action="store_true", help="rebuild the incremental facts"
    )
    refresh.add_argument(
        "--run-id", help="give the same id again to resume a stopped run"
    )

    backfill = add_command(
        "backfill",
        _backfill,
        "restate a range of dates in the incremental facts",
        *io_flags,
    )
    for bound in ("first", "last"):
        backfill.add_argument(bound, type=date.fromisoformat)
    compact = add_command(
        "compact",
        _compact,
        "merge the small files of a fact's finished months",
        "--target-dir",
    )
    compact.add_argument("table")
    compact.add_argument(
        "--file-bytes",
        type=int,
        help="the size to merge files up to; 128 MiB unless configured",
    )

    dry_run = add_command(
        "try",
        _try,
        "rebuild and test what a change affects, beside production",
        *io_flags,
        "--production-dir",
    )
    dry_run.add_argument("--changed", nargs="+", default=[], metavar="RELATION")
    dry_run.add_argument(
        "--tolerate-known-failures",
        action="store_true",
        help="fail only if a test gets worse",
    )

    add_command(
        "test",
        _test,
        "test the tables of a star schema as they are stored",
        "--target-dir",
    )
    add_command(
        "test-sources",
        _test_sources,
        "test the raw sources for their columns and required values",
        *io_flags,
    )
    add_command(
        "feed",
        _feed,
        "publish the dashboards' daily feed from a stored star schema",
        "--target-dir",
    )
    drift = add_command(
        "drift",
        _drift,
        "count how the incremental facts differ from a full rebuild",
        *io_flags,
    )

    run = add_command(
        "run", _run, "run one job and show or save its result", "--source-dir"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB", help=", ".join(JOBS))
    run.add_argument("--target-dir", help="where the job stores its tables")

    stream = add_command(
        "stream",
        _stream,
        "keep a table current from an inbox folder",
        "--inbox-dir",
        "--target-dir",
    )
    stream.add_argument("stream", choices=_STREAMS)
    stream.add_argument(
        "--every", help='such as "1 hour"; without it, take what has arrived and stop'
    )
    stream.add_argument("--max-files", type=int, help="the most files in one batch")
    stream.add_argument(
        "--source-dir",
        help="where shop_revenue finds the products, if not in the inbox",
    )

    sql = add_command("sql", _sql, "query a stored star schema", "--target-dir")
    sql.add_argument("query")
    for subparser in (reload, infer, backfill, drift, run, sql):
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result; without it the first rows are shown",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    config = ClubConfig.from_toml(args.config) if args.config else DEFAULTS
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("slotflow").setLevel(logging.INFO)
    try:
        return args.action(
            get_session(), args, replace(config, as_of=args.as_of or config.as_of)
        )
    except DataTestError as error:
        print(f"data tests failed: {error}", file=sys.stderr)
        return 1
    except (BadDeliveryError, SchemaDriftError) as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
