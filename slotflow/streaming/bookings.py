"""Streaming jobs for booking exports and raw bookings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.operators.frames import union_by_name
from slotflow.operators.incremental import load_delete_insert
from slotflow.operators.joins import (
    allow_broadcast_if_small,
    semi_join,
    disable_broadcast,
    allow_skew_split,
)
from slotflow.plans import courts, staging
from slotflow.plans.publish import open_table, get_table_path
from slotflow.plans.schemas import TABLE_CONTRACTS, select_published_columns
from slotflow.sources.exports import decode_exports
from slotflow.sources.folders import materialized, resolve_output_dir
from slotflow.sources.landing import LAYOUTS, landing_tables
from slotflow.sources.raw import scan_source
from slotflow.sources.tables import StoredTable, by_day, read_table
from slotflow.streaming.inbox import (
    BatchTags,
    Inbox,
    append_idempotent,
    backfill,
    batch_marker,
)

_SOURCE = "court_usage"
_BY_DAY = by_day("reservation_date")


def start_booking_exports(inbox: Inbox, target_dir: str) -> StreamingQuery:
    """Append each incoming booking export exactly once to the raw, quarantine and ledger tables."""

    def append_batch(batch_df: DataFrame, tags: BatchTags) -> None:
        for path, df in landing_tables(batch_df, _SOURCE).items():
            append_idempotent(
                StoredTable(inbox.spark, f"{target_dir}/{path}", tags=tags), df
            )

    files_df = (
        inbox.stream("export_files")
        .filter(F.col("source_name") == _SOURCE)
        .drop("source_name", "manifest")
    )
    decoded_df = decode_exports(files_df, LAYOUTS[_SOURCE])
    table_paths = [
        f"{target_dir}/{path}" for path in landing_tables(decoded_df, _SOURCE)
    ]
    return inbox.start(
        decoded_df,
        append_batch,
        f"{target_dir}/checkpoints/booking_exports",
        tables=table_paths,
    )


def stream_booking_exports(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Ingest the booking export files as a stream and return the ledger of per-file load results."""
    target_dir = resolve_output_dir(spark, target_dir)
    files_df = scan_source(spark, source_dir, "export_files").filter(
        F.col("source_name") == _SOURCE
    )
    backfill(start_booking_exports, {"export_files": files_df}, target_dir)
    return read_table(spark, f"{target_dir}/ledger/{_SOURCE}").drop("dropped_columns")


def start_reservations(inbox: Inbox, target_dir: str) -> StreamingQuery:
    """Upsert bookings into ``fct_reservations``. A later duplicate replaces a stored booking only if it ranks first.

    The state store holds the top-ranked booking per court and start time. New bookings are appended without reading
    the table, however late they arrive. Exact and lower-ranked duplicates are ignored, and only day partitions with
    a superseded booking are rewritten.
    """
    table_name = "fct_reservations"

    def upsert_batch(batch_df: DataFrame, tags: BatchTags) -> None:
        append_idempotent(
            open_table(inbox.spark, target_dir, "unreadable_bookings", tags),
            staging.unreadable_bookings(batch_df),
        )
        table = StoredTable(
            inbox.spark,
            f"{target_dir}/{table_name}",
            TABLE_CONTRACTS[table_name].columns,
            _BY_DAY,
            tags,
        )
        if not table.is_current:
            updates_df = select_published_columns(
                courts.reservations(
                    courts.bookings(staging.readable_bookings(batch_df))
                ),
                table_name,
            )
            replacements_df = batch_df.filter("displaces").withColumn(
                "reservation_id", courts.reservation_id()
            )
            load_delete_insert(
                table, updates_df, ["reservation_id"], restated=replacements_df
            )

    staged_df = staging.stage_bookings(inbox.stream(_SOURCE))
    changes_df = union_by_name(
        [
            _find_new_top_ranked(staging.readable_bookings(staged_df)),
            staged_df.filter("reason IS NOT NULL"),
        ]
    )
    table_paths = [
        f"{target_dir}/{table_name}",
        get_table_path(target_dir, "unreadable_bookings"),
    ]
    return inbox.start(
        changes_df,
        upsert_batch,
        f"{target_dir}/checkpoints/{table_name}",
        output_mode="update",
        tables=table_paths,
    )


def _find_new_top_ranked(bookings_df: DataFrame) -> DataFrame:
    """Return each batch's bookings that rank first for their key so far. ``displaces`` flags those replacing an earlier one."""
    value_columns = [
        name for name in bookings_df.columns if name not in courts.BOOKING_KEY
    ]
    nulls_last_keys = (
        sort_key
        for name in value_columns
        for sort_key in (F.isnull(name).alias(f"no_{name}"), name)
    )
    state_df = (
        bookings_df.withColumn("stamp", batch_marker())
        .groupBy(*courts.BOOKING_KEY)
        .agg(
            F.min(F.struct(*nulls_last_keys, "stamp")).alias("winner"),
            (F.min("stamp") != F.max("stamp")).alias("displaces"),
        )
    )
    updates_df = state_df.filter(F.col("winner.stamp") == batch_marker())
    return updates_df.select(
        *courts.BOOKING_KEY, *(f"winner.{name}" for name in value_columns), "displaces"
    )


def _read_booking_inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {
        _SOURCE: scan_source(spark, source_dir, _SOURCE).select(
            *staging.BOOKING_INPUT_COLUMNS
        )
    }


def stream_reservations(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Stream the raw bookings into ``fct_reservations`` and return the table."""
    target_dir = resolve_output_dir(spark, target_dir)
    backfill(start_reservations, _read_booking_inputs(spark, source_dir), target_dir)
    return read_table(spark, f"{target_dir}/fct_reservations")


def start_daily_court_stats(
    inbox: Inbox, target_dir: str, config: ClubConfig = DEFAULTS
) -> StreamingQuery:
    """Keep ``fct_daily_court_stats`` right for every court-day that has had a booking, however late.

    The winning bookings are remembered in a table. A batch reads and rewrites only its own days of both.
    """
    table_name = "fct_daily_court_stats"

    def compute_daily_stats(
        bookings_df: DataFrame, court_days_df: DataFrame
    ) -> DataFrame:
        grid_df = court_days_df.filter(courts.is_on_grid(config))
        slots_df = courts.slots(
            bookings_df, grid_df, hours=config.hours, winter_breaks=config.winter_breaks
        )
        return select_published_columns(
            courts.daily_utilization(slots_df, booked_types=config.booked_types),
            table_name,
        )

    def upsert_batch(batch_df: DataFrame, _: BatchTags) -> None:
        table = StoredTable(
            inbox.spark,
            f"{target_dir}/{table_name}",
            TABLE_CONTRACTS[table_name].columns,
            _BY_DAY,
        )
        state_table = StoredTable(
            inbox.spark,
            f"{target_dir}/memory/{table_name}",
            batch_df.schema.toDDL(),
            _BY_DAY,
        )
        with materialized(
            batch_df.select(*courts.COURT_DAY_KEY).distinct()
        ) as affected_keys_df:
            state_df = state_table.read(state_table.partitions_of(affected_keys_df))
            existing_df = allow_skew_split(
                semi_join(
                    state_df,
                    allow_broadcast_if_small(affected_keys_df),
                    courts.COURT_DAY_KEY,
                )
            )
            # As the last column, ``is_new`` is only a tiebreaker: the stored booking outranks an exact duplicate.
            candidates_df = union_by_name(
                [
                    batch_df.withColumn("is_new", F.lit(True)),
                    existing_df.withColumn("is_new", F.lit(False)),
                ]
            )
            with materialized(courts.deduplicate_bookings(candidates_df)) as deduped_df:
                # The row for a court-day outside the grid is deleted if a late duplicate supersedes its only usable booking.
                load_delete_insert(
                    table,
                    compute_daily_stats(deduped_df, affected_keys_df),
                    courts.COURT_DAY_KEY,
                    restated=affected_keys_df,
                )
                updates_df = deduped_df.filter("is_new").drop("is_new")
                replacements_df = semi_join(
                    updates_df, disable_broadcast(existing_df), courts.BOOKING_KEY
                )
                load_delete_insert(
                    state_table,
                    updates_df,
                    courts.BOOKING_KEY,
                    restated=replacements_df,
                )

    readable_df = staging.readable_bookings(
        staging.stage_bookings(inbox.stream(_SOURCE))
    )
    table_paths = [f"{target_dir}/{table_name}", f"{target_dir}/memory/{table_name}"]
    return inbox.start(
        readable_df,
        upsert_batch,
        f"{target_dir}/checkpoints/{table_name}",
        tables=table_paths,
    )


def stream_daily_court_stats(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Stream the raw bookings into daily court statistics and return the table."""
    target_dir = resolve_output_dir(spark, target_dir)
    start_query = partial(start_daily_court_stats, config=config)
    backfill(start_query, _read_booking_inputs(spark, source_dir), target_dir)
    return read_table(spark, f"{target_dir}/fct_daily_court_stats")
