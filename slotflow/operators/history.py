"""SCD Type 2 history: one row per version of a key, valid over ``[valid_from, valid_to)``.

Every key has exactly one open version, whose ``valid_to`` is null.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotflow.functions.dates import local_timestamp, seconds_between
from slotflow.functions.keys import surrogate_key
from slotflow.operators.incremental import apply_row_diff
from slotflow.operators.joins import (
    join_dimension,
    semi_join,
    disable_broadcast,
    allow_skew_split,
)
from slotflow.operators.ordering import with_lead, with_lag
from slotflow.operators.sightings import LastSeenIndex
from slotflow.session import map_concurrently
from slotflow.sources.folders import Folder
from slotflow.sources.tables import Partitioning, StoredTable

# Partitioning for history tables. In-order loads only ever append to the closed partition.
VALIDITY_PARTITIONING = Partitioning(
    "validity", "IF(valid_to IS NULL, 'open', 'closed')"
)

_REPLAY_MARKER_FILE = "last_delivery_replayed.txt"


def build_scd2_versions(
    observations: DataFrame, key: str, tracked_cols: Sequence[str], seen_at_col: str
) -> DataFrame:
    """Build SCD2 versions from observations, which must be unique per key and ``seen_at_col``.

    An observation opens a version if it is the key's first or differs from the previous one in a tracked column.
    Handles any number of loads in one pass. Only tracked columns go through the sort; the rest are joined back later.
    """
    df = observations.withColumnRenamed(seen_at_col, "valid_from")
    tracked_values = F.struct(*tracked_cols)
    version_key = F.struct(key, "valid_from")
    with_previous = with_lag(df, key, "valid_from", tracked_values, "_before")
    version_starts = with_previous.filter(
        ~tracked_values.eqNullSafe(F.col("_before"))
    ).select(key, "valid_from")
    intervals = with_lead(
        version_starts, key, "valid_from", F.col("valid_from"), "valid_to"
    )
    version_ends = disable_broadcast(
        intervals.select(version_key.alias("_opening"), "valid_to")
    )
    versions = df.join(version_ends, version_key == F.col("_opening")).drop("_opening")
    return versions.withColumns(
        {
            "version_id": surrogate_key(key, "valid_from"),
            "updated_at": F.col("valid_from"),
        }
    )


def snapshot_scd2(
    table: StoredTable,
    seen_index: LastSeenIndex,
    batch: DataFrame,
    stage: Callable[[DataFrame], DataFrame],
    deduplicate: Callable[[DataFrame], DataFrame],
    tracked_cols: Sequence[str],
) -> None:
    """Merge a batch of new, late, partial or repeated loads into an SCD2 table that uses ``VALIDITY_PARTITIONING``.

    ``stage`` converts batch rows to observations, and ``deduplicate`` keeps one per key and load. Only unseen loads
    are staged, and only their keys are replayed, starting from the earliest such load. Only changed versions are
    written. Versions are closed and opened in one commit, so a crash cannot leave a key with two open versions.
    """
    key = seen_index.key
    seen_at_col = seen_index.seen_at
    work_dir = Folder(table.spark, table.work_dir)
    last_replayed = (
        int(work_dir.read(_REPLAY_MARKER_FILE))
        if work_dir.has(_REPLAY_MARKER_FILE)
        else -1
    )
    record_batch = partial(seen_index.record, batch, stage)
    if table.exists or seen_index.last_number >= 0:
        record_batch()
    else:
        # The initial history depends only on this batch, so it is written concurrently with the index.
        write_history = partial(
            table.stage,
            build_scd2_versions(
                deduplicate(stage(batch)), key, tracked_cols, seen_at_col
            ),
            file_per_task=True,
        )
        table.commit(
            map_concurrently(table.spark, call, [record_batch, write_history])[
                write_history
            ]
        )
        last_replayed = seen_index.last_number
    if not table.exists:
        table.append(
            build_scd2_versions(
                deduplicate(seen_index.everything()), key, tracked_cols, seen_at_col
            )
        )
    elif last_replayed < seen_index.last_number:
        replay_from, affected_keys, observations = seen_index.disturbed_after(
            last_replayed
        )
        overlapping = table.read().filter(
            F.isnull("valid_to") | (F.col("valid_to") >= local_timestamp(replay_from))
        )
        existing = semi_join(overlapping, disable_broadcast(affected_keys), [key])
        # Stored versions count as observations too; the one valid at the replay start covers all earlier history.
        version_starts = existing.withColumnRenamed("valid_from", seen_at_col).select(
            *observations.columns
        )
        history = build_scd2_versions(
            deduplicate(observations.union(version_starts)),
            key,
            tracked_cols,
            seen_at_col,
        )
        apply_row_diff(table, existing, history, [key, "valid_from"])
    work_dir.write(_REPLAY_MARKER_FILE, str(seen_index.last_number))


def with_last_seen(history: DataFrame, seen_index: LastSeenIndex) -> DataFrame:
    """Add ``last_seen_at``: the time of the latest load that contained the key while the version was valid."""
    key = seen_index.key
    seen_at_col = seen_index.seen_at
    observations = join_as_of(
        seen_index.everything().select(key, seen_at_col),
        history,
        key,
        seen_at_col,
        ["valid_from"],
    )
    last_seen = observations.groupBy(key, "valid_from").agg(
        F.max(seen_at_col).alias("last_seen_at")
    )
    return history.join(last_seen, [key, "valid_from"], "left")


def get_snapshots_as_of(
    history: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return the versions valid at each timestamp in a single scan, adding the timestamp as ``as_of``."""
    as_of = F.explode(F.array(*map(local_timestamp, sorted(set(timestamps)))))
    return history.withColumn("as_of", as_of).filter(
        "valid_from <= as_of AND (valid_to IS NULL OR as_of < valid_to)"
    )


def join_as_of(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Join each fact to the attributes of the version valid at ``time_col``, or nulls if none was valid.

    Facts whose key has no history are dropped.

    Comparing each fact with every version of its key would be quadratic for a hot key with many versions. Each key's
    history is therefore split into as many equal-width time bins as it has versions, and a fact is compared only with
    the versions that overlap its bin: two on average.
    """
    version = F.struct(*attributes)

    def get_time_bin(column: str) -> Column:
        return F.call_function(
            "div", seconds_between("_first", column), F.col("_period_length")
        )

    key_stats = history.groupBy(key).agg(
        F.min("valid_from").alias("_first"),
        F.max("valid_from").alias("_open_from"),
        F.max_by(version, "valid_from").alias("_open_version"),
        F.expr(
            "bigint(max(valid_from) - min(valid_from)) div count(*) + 1 AS _period_length"
        ),
    )
    closed_versions = join_dimension(
        history.filter("valid_to IS NOT NULL"),
        key_stats,
        [key],
        ["_first", "_period_length"],
    ).select(
        F.col(key).alias("_key"),
        F.explode(
            F.sequence(get_time_bin("valid_from"), get_time_bin("valid_to"))
        ).alias("_period"),
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
        version.alias("_closed_version"),
    )
    join_condition = F.expr(
        f"`{key}` = _key AND _from <= `{time_col}` AND `{time_col}` < _to"
    ) & (get_time_bin(time_col) == F.col("_period"))
    return (
        facts.join(allow_skew_split(key_stats), key)
        .join(allow_skew_split(closed_versions), join_condition, "left")
        .withColumn(
            "_version",
            F.expr(f"IF(`{time_col}` >= _open_from, _open_version, _closed_version)"),
        )
        .select(*facts.columns, "_version.*")
    )
