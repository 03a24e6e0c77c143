"""A run-length encoded index of the loads in which each state of a key was observed.

A history table does not record loads that changed nothing. But if a different state arrives late between two such
loads, the second must open a new version. This index records them, so earlier loads never need to be replayed.

Loads are numbered in arrival order. A state observed in consecutive loads is stored as one row, with the ``starts`` and
``ends`` of that run of load numbers. Only runs that include the latest load can still grow, so only they are rewritten.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from slotflow.functions.dates import local_timestamp
from slotflow.operators.joins import (
    anti_join,
    semi_join,
    disable_broadcast,
    allow_skew_split,
)
from slotflow.sources.tables import Partitioning, StoredTable

# Capping the run length bounds the rows that one task merges or explodes, regardless of the number of loads.
_MAX_RUN_LENGTH = 4096


class LastSeenIndex:
    """An index persisted alongside a ``history`` table. A load is the set of rows with the same ``seen_at``."""

    def __init__(self, history: StoredTable, key: str, seen_at: str) -> None:
        self.key, self.seen_at = key, seen_at
        self._loads = StoredTable(history.spark, f"{history.work_dir}/deliveries")
        self._runs = StoredTable(
            history.spark,
            f"{history.work_dir}/sightings",
            None,
            Partitioning("run", "run"),
        )
        if (
            self._loads.exists
            and _get_last_load_number(self._loads) != self.last_number
        ):
            # Roll back loads that an interrupted job committed without their runs.
            self._loads.tags = self._runs.stored_tags
            self._loads.replace(
                self._loads.read().filter(F.col("number") <= self.last_number)
            )

    @property
    def last_number(self) -> int:
        """The number of the latest recorded load, or -1 if there is none."""
        return _get_last_load_number(self._runs)

    def record(
        self, source: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Record the loads not already recorded with identical rows. Only those are passed to ``transform``."""
        # xxhash64 skips nulls, so hash each column's null flag as well.
        row_hash = F.xxhash64(*source.columns, *map(F.isnull, source.columns)).cast(
            "decimal(20,0)"
        )
        new_loads = source.groupBy(self.seen_at).agg(F.sum(row_hash).alias("digest"))
        if self._loads.exists:
            new_loads = anti_join(new_loads, self._loads.read(), new_loads.columns)
        number = F.monotonically_increasing_id() + self.last_number + 1
        metrics = Observation()
        loads = self._loads.stage(
            new_loads.sort(self.seen_at)
            .withColumn("number", number)
            .observe(metrics, F.max("number").alias("number"))
        )
        if (last_load := metrics.get["number"]) is None and self._runs.exists:
            loads.discard()
            return

        last_load = self.last_number if last_load is None else last_load
        states = transform(
            semi_join(source, loads.read(), [self.seen_at])
            if self._loads.exists
            else source
        )
        runs = self._extended_runs(states, loads.read()).selectExpr(
            "*", f"IF(ends > {last_load}, 'open', 'closed') AS run"
        )
        staged_runs = self._runs.stage(runs, file_per_task=True)
        self._loads.tags = self._runs.tags = {"last_number": str(last_load)}
        self._loads.commit(loads)
        self._runs.commit(
            staged_runs, replacing={"open"}.intersection(self._runs.partitions)
        )

    def everything(self) -> DataFrame:
        """Return one row per state and load in which it was observed, with the load's ``seen_at``."""
        return self._spelt_out(self._runs.read(), 0)

    def disturbed_after(
        self, load_number: int
    ) -> tuple[datetime, DataFrame, DataFrame]:
        """Return the earliest time and the keys affected by loads after ``load_number``, and their observations since.

        If loads arrive in order, these are just the new observations.
        """
        loads = self._loads.read()
        runs = self._runs.read()
        (since,) = (
            loads.filter(F.col("number") > load_number)
            .agg(F.min(self.time_of(self.seen_at)))
            .first()
        )
        is_in_range = self.time_of(self.seen_at) >= local_timestamp(since)
        (first_load,) = loads.filter(is_in_range).agg(F.min("number")).first()
        keys = runs.filter(F.col("ends") > load_number + 1).select(f"state.{self.key}")
        candidate_runs = runs.filter(F.col("ends") > first_load).withColumn(
            self.key, F.col(f"state.{self.key}")
        )
        affected_runs = semi_join(candidate_runs, disable_broadcast(keys), [self.key])
        return (
            since,
            keys,
            self._spelt_out(affected_runs, first_load).filter(is_in_range),
        )

    @staticmethod
    def time_of(column: str) -> Column:
        """Return the load timestamp, treating null as the earliest possible time."""
        return F.coalesce(column, local_timestamp(datetime.min))

    def _extended_runs(self, states: DataFrame, loads: DataFrame) -> DataFrame:
        """Merge the open runs with the states observed in newly numbered loads.

        Runs of one state can be adjacent but never overlap, so a boundary that both ends one run and starts another can
        be dropped. A single aggregation therefore deduplicates and merges, and the states are shuffled only once.
        """
        state = F.struct(
            *(name for name in states.columns if name != self.seen_at)
        ).alias("state")
        load_numbers = loads.selectExpr(
            f"`{self.seen_at}` AS _load", "number AS _number"
        )
        observed = states.join(
            load_numbers, F.col(self.seen_at).eqNullSafe(F.col("_load"))
        ).select(state, "_number")
        runs = observed.selectExpr("state", "_number AS starts", "_number + 1 AS ends")
        if self._runs.exists:
            runs = runs.unionByName(self._runs.read(["open"]))
        starts = F.collect_set("starts")
        ends = F.collect_set("ends")
        merged = runs.groupBy("state", F.expr(f"starts div {_MAX_RUN_LENGTH}")).agg(
            F.sort_array(F.array_except(starts, ends)).alias("starts"),
            F.sort_array(F.array_except(ends, starts)).alias("ends"),
        )
        return merged.select("state", F.inline(F.arrays_zip("starts", "ends")))

    def _spelt_out(self, runs: DataFrame, first_load: int) -> DataFrame:
        exploded = runs.select(
            "state",
            F.expr(
                f"explode(sequence(greatest(starts, {first_load}), ends - 1)) AS number"
            ),
        )
        return exploded.join(allow_skew_split(self._loads.read()), "number").select(
            "state.*", self.seen_at
        )


def _get_last_load_number(table: StoredTable) -> int:
    return int(table.stored_tags.get("last_number", -1))
