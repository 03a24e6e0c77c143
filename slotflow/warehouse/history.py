"""SCD Type 2 member history and point-in-time queries against it."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from slotflow.functions.clock import timestamp_at_seconds
from slotflow.operators.history import join_as_of, get_snapshots_as_of, with_last_seen
from slotflow.plans.club import Club
from slotflow.plans.dimensions import TRACKED_MEMBER_COLUMNS
from slotflow.plans.graph import MEMBER_HISTORY
from slotflow.plans.publish import open_table
from slotflow.sources.folders import materialize, resolve_output_dir
from slotflow.warehouse.loads import extend_member_history, get_member_observations

REPORTING_INSTANTS = (datetime(2022, 7, 1, 6), datetime(2023, 5, 15))


def snapshot_members(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    loaded_through: date | None = None,
) -> DataFrame:
    """Create or extend the stored member history from unprocessed roster loads.

    All staged columns are stored with their values at the start of each version. The tracked columns are returned.
    """
    table = open_table(spark, resolve_output_dir(spark, target_dir), MEMBER_HISTORY)
    history = extend_member_history(
        Club(spark, source_dir, loaded_through=loaded_through), table
    )
    return history.select(
        "version_id",
        "member_id",
        *TRACKED_MEMBER_COLUMNS,
        "post_code",
        "updated_at",
        "valid_from",
        "valid_to"
    )


def snapshot_current_roster(
    spark: SparkSession, source_dir: str, target_dir: str
) -> DataFrame:
    """Extend a warehouse's member history from only the most recently landed roster and return the stored result.

    The result matches a single run over all loads so far, even if this one is late-arriving or a duplicate: state A in
    April and October, followed by a late B for July, produces A, B, A. Each version also has ``last_seen_at``, the
    latest load that confirmed it, which distinguishes current members from those no longer in the source.
    """
    table = open_table(spark, target_dir, MEMBER_HISTORY)
    history = with_last_seen(
        extend_member_history(Club(spark, source_dir), table),
        get_member_observations(table),
    )
    return history.select(
        "member_id", *TRACKED_MEMBER_COLUMNS, "valid_from", "valid_to", "last_seen_at"
    )


def members_as_of(
    spark: SparkSession,
    source_dir: str,
    instants: Sequence[datetime] = REPORTING_INSTANTS,
) -> DataFrame:
    """Return a point-in-time snapshot of the roster for each timestamp in ``instants``."""
    snapshots = get_snapshots_as_of(Club(spark, source_dir)[MEMBER_HISTORY], instants)
    return snapshots.select(
        "as_of", "member_id", *TRACKED_MEMBER_COLUMNS, "valid_from", "valid_to"
    )


def bookings_with_member_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each member booking to the membership version that was valid at the reservation's start time."""
    club = Club(spark, source_dir)
    attributes = ["valid_from", "current_type_of_membership", "is_club_member", "city"]
    history = materialize(
        club[MEMBER_HISTORY].select("member_id", "valid_to", *attributes)
    )
    bookings = club["bookings"].select(
        "reservation_id",
        "member_id",
        timestamp_at_seconds("reservation_date", "starts").alias("reservation_start"),
    )
    enriched = join_as_of(
        bookings, history, "member_id", "reservation_start", attributes
    )
    return enriched.withColumnRenamed(
        "current_type_of_membership", "type_of_membership"
    )
