"""Streaming job that tracks membership type changes across roster loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotflow.functions.dates import local_timestamp
from slotflow.operators.history import VALIDITY_PARTITIONING
from slotflow.operators.incremental import apply_row_diff
from slotflow.operators.joins import semi_join, disable_broadcast
from slotflow.operators.ordering import with_lag
from slotflow.operators.sightings import LastSeenIndex
from slotflow.plans.club import Club
from slotflow.sources.folders import resolve_output_dir
from slotflow.sources.raw import scan_source
from slotflow.sources.tables import StoredTable, by_day, read_table
from slotflow.streaming.inbox import BatchTags, Inbox, backfill
from slotflow.warehouse.loads import extend_member_history

_CHANGES_SCHEMA = (
    "member_id bigint, changed_at timestamp_ntz, old_type string, new_type string"
)


def find_membership_changes(history_df: DataFrame) -> DataFrame:
    """Return a change record for each version whose membership type differs from the member's previous version."""
    membership = F.struct(F.col("current_type_of_membership").alias("type"))
    lagged_df = with_lag(history_df, "member_id", "valid_from", membership, "before")
    return lagged_df.filter(
        "before IS NOT NULL AND NOT before.type <=> current_type_of_membership"
    ).selectExpr(
        "member_id",
        "valid_from AS changed_at",
        "before.type AS old_type",
        "current_type_of_membership AS new_type",
    )


def start_member_changes(inbox: Inbox, target_dir: str) -> StreamingQuery:
    """Maintain the ``member_changes`` log, correcting it when a load arrives late or is split across batches.

    The stream itself is stateless. Each batch extends a stored member history, ignoring duplicates, and the log for its
    members is recomputed from the batch's earliest load onward. In-order loads only require an append.
    """

    def update_change_log(batch_df: DataFrame, _: BatchTags) -> None:
        state_table = StoredTable(
            inbox.spark,
            f"{target_dir}/memory/member_changes",
            partition_by=VALIDITY_PARTITIONING,
        )
        history_df = extend_member_history(
            Club(inbox.spark, inbox.folder).using({"club_members": batch_df}),
            state_table,
        )
        table = StoredTable(
            inbox.spark,
            f"{target_dir}/member_changes",
            _CHANGES_SCHEMA,
            by_day("changed_at"),
        )
        min_loaded_at = (
            batch_df.agg(F.min(LastSeenIndex.time_of("loaded_at"))).first()[0]
            or datetime.max
        )
        since = local_timestamp(min_loaded_at)
        members_df = disable_broadcast(
            batch_df.selectExpr("clublidnummer AS member_id")
        )
        recent_df = table.read(
            day for day in table.partitions if day >= min_loaded_at.date().isoformat()
        )
        existing_df = semi_join(
            recent_df.filter(F.col("changed_at") >= since), members_df, ["member_id"]
        )
        versions_df = semi_join(
            history_df.filter(F.coalesce("valid_to", since) >= since),
            members_df,
            ["member_id"],
        )
        apply_row_diff(
            table,
            existing_df,
            find_membership_changes(versions_df),
            ["member_id", "changed_at"],
        )

    roster_df = inbox.stream("club_members")
    table_paths = [
        f"{target_dir}/member_changes",
        f"{target_dir}/memory/member_changes",
    ]
    return inbox.start(
        roster_df,
        update_change_log,
        f"{target_dir}/checkpoints/member_history",
        tables=table_paths,
    )


def stream_member_changes(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Stream the roster loads into a membership type change log and return the table."""
    target_dir = resolve_output_dir(spark, target_dir)
    backfill(
        start_member_changes,
        {"club_members": scan_source(spark, source_dir, "club_members")},
        target_dir,
    )
    return read_table(spark, f"{target_dir}/member_changes")
