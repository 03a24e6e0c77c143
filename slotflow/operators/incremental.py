"""Incremental load strategies that update a stored table without a full rebuild.

A load rewrites only the files in which it replaces rows, and returns the files that it added. An interrupted load
either changes nothing or is completed by the next one, so it is safe to retry.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotflow.functions.dates import month_start
from slotflow.operators.checks import check_unique_combination
from slotflow.operators.joins import (
    allow_broadcast_if_small,
    anti_join,
    semi_join,
    allow_skew_split,
)
from slotflow.sources.folders import materialized
from slotflow.sources.tables import ParquetDataset, StoredTable


class DuplicateKeyError(ValueError):
    """Raised when a batch to be merged contains duplicate keys."""


class Watermarks:
    """High watermarks of a stored table: the maximum ``cursor`` value per numeric group ID, minus a lookback.

    Each group, including null, has its own watermark, so lagging or new groups lose no rows. Watermarks are persisted
    alongside the table. They are recomputed from its rows only if the last load bypassed them, as a full build does.

    Args:
        held_at: Cap watermarks at this date, so that a future-dated row does not cause earlier dates to be skipped.

    Attributes:
        restate: Whether any stored row can be above the watermarks.
        terms: The load since which the watermarks have only advanced, and the lookback and cap that lower them.
    """

    def __init__(
        self,
        table: StoredTable,
        group: str,
        cursor: str,
        lookback_days: int = 0,
        held_at: date | None = None,
    ) -> None:
        self.table = table
        self.group = group
        self.cursor = cursor
        self.restate = bool(lookback_days or held_at)
        self._kept = StoredTable(table.spark, f"{table.work_dir}/marks")
        self._newest = self._marks = None
        if table.exists:
            if self._kept.exists and self._kept.stored_tags["load"] == table.last_load:
                self._newest = self._kept.read()
            else:
                self.advance(None)
            latest = F.least(cursor, F.lit(held_at)) if held_at else F.col(cursor)
            self._marks = self._newest.select(
                group,
                (latest - F.expr(f"INTERVAL {lookback_days} DAYS")).alias("_mark"),
            )
        origin = self._kept.stored_tags["origin"] if table.exists else ""
        self.terms = {
            "origin": origin,
            "lookback_days": str(lookback_days),
            "held_at": str(held_at or date.max),
        }

    def are_no_lower_than(self, previous_terms: Mapping[str, str]) -> bool:
        """Return whether every watermark is guaranteed to be at least as high as it was under ``previous_terms``."""
        return (
            self.terms["origin"] == previous_terms.get("origin")
            and int(self.terms["lookback_days"]) <= int(previous_terms["lookback_days"])
            and self.terms["held_at"] >= previous_terms["held_at"]
        )

    def advance(self, files: Iterable[str] | None) -> None:
        """Update and persist the watermarks after a load that added ``files``."""
        if self._newest is None:
            df = self.table.read()
            origin = self.table.last_load
        else:
            added = self.table.stored.read_files(files).select(self.group, self.cursor)
            df = added.union(self._newest)
            origin = self._kept.stored_tags["origin"]
        self._kept.tags = {"load": self.table.last_load, "origin": origin}
        self._newest = self._kept.replace(
            df.groupBy(self.group).agg(F.max(self.cursor).alias(self.cursor))
        )

    def with_mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the watermark of each row's group, or null if the group has no stored rows."""
        if self._marks is None:
            return df.withColumn(output_col, F.lit(None))
        watermarks = allow_skew_split(self._marks.toDF("_group", output_col))
        return df.join(watermarks, F.expr(f"`{self.group}` <=> _group"), "left").drop(
            "_group"
        )

    def is_above(self, watermark_col: str) -> Column:
        return F.expr(
            f"`{watermark_col}` IS NULL OR `{self.cursor}` > `{watermark_col}`"
        )

    def newer(self, df: DataFrame) -> DataFrame:
        """Return the rows strictly above their group's watermark. Groups with no stored rows are not filtered."""
        if self._marks is None:
            return df
        return allow_skew_split(
            self.with_mark(df, "_mark").filter(self.is_above("_mark")).drop("_mark")
        )

    def first_new_days(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return the day after each group's watermark. Groups in ``df`` without a watermark get null."""
        groups = df.select(self.group, F.lit(None).cast("date").alias(output_col))
        if self._marks is not None:
            groups = groups.union(
                self._marks.select(self.group, F.date_add("_mark", 1))
            )
        return groups.groupBy(self.group).agg(F.max(output_col).alias(output_col))


def load_append(
    table: StoredTable,
    source: DataFrame,
    watermarks: Watermarks,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> list[str]:
    """Append the rows above their group's watermark without modifying stored rows.

    Rows with a null cursor are skipped, because later runs could not tell whether they were already loaded. Put
    expensive steps such as deduplication in ``transform``, which receives only the new rows.
    """
    return table.append(
        transform(watermarks.newer(source.filter(F.col(watermarks.cursor).isNotNull())))
    )


def load_delete_insert(
    table: StoredTable,
    batch: DataFrame,
    keys: Sequence[str],
    restated: DataFrame | None = None,
) -> list[str]:
    """Delete the stored rows whose key is in the batch, then insert the batch.

    A key is looked up only in the partition of its new row. If that is not enough, or some keys no longer have
    rows, pass the keys to delete as ``restated``, along with the columns that determine their partitions.
    """
    staged = table.stage(batch)
    if restated is None:
        return _rewrite_affected_files(
            table,
            staged,
            staged.read(),
            keys,
            _read_candidate_rows(table, staged, keys),
        )
    if not table.exists:
        return table.commit(staged)
    layout = table.partition_by
    partition_cols = (
        {layout.column: layout.label(restated)}
        if layout and layout.column not in keys
        else {}
    )
    # Materialize the keys because they are read several times and may be expensive to compute.
    with materialized(
        restated.withColumns(partition_cols).select(*keys, *partition_cols)
    ) as deletes:
        partitions = table.partitions_of(deletes) if layout else None
        return _rewrite_affected_files(
            table,
            staged,
            deletes,
            keys,
            None if partitions == [] else table.read(partitions),
        )


def apply_row_diff(
    table: StoredTable, stored: DataFrame, desired: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Replace the ``stored`` subset of the table with the ``desired`` rows, writing only the differences.

    Keys must be unique on each side under null-safe equality. Each side is evaluated once.
    """
    old, new = (
        df.select(F.struct(*keys).alias("key"), F.struct(*desired.columns).alias(side))
        for side, df in (("old", stored), ("new", desired))
    )
    with materialized(
        old.join(new, "key", "full").filter("NOT old <=> new").drop("key")
    ) as diff:
        deletes, inserts = (
            diff.filter(f"{side} IS NOT NULL").select(f"{side}.*")
            for side in ("old", "new")
        )
        return load_delete_insert(table, inserts, keys, restated=deletes)


def load_merge(table: StoredTable, batch: DataFrame, keys: Sequence[str]) -> list[str]:
    """Upsert the batch: overwrite stored rows with matching keys and insert the rest.

    Raises ``DuplicateKeyError`` and leaves the table unchanged if the batch contains duplicate keys.
    """
    staged = table.stage(batch)
    staged_df = staged.read()
    if duplicate := check_unique_combination(staged_df, keys).first():
        staged.discard()
        raise DuplicateKeyError(
            f"batch for {table.path} holds a key more than once: {duplicate.asDict()}"
        )
    return _rewrite_affected_files(
        table, staged, staged_df, keys, _read_candidate_rows(table, staged, keys)
    )


def _read_candidate_rows(
    table: StoredTable, staged: ParquetDataset, keys: Sequence[str]
) -> DataFrame | None:
    """Read any stored rows that could match a staged key. Files are sorted, so footer statistics prune most of them."""
    partitions = (
        set(staged.partitions).intersection(table.partitions)
        if table.partition_by
        else None
    )
    if not table.exists or partitions == set():
        return None
    df = table.read(partitions)
    for name, *bounds in staged.extents:
        if name in keys:
            lower, upper = (
                F.lit(bound).cast(df.schema[name].dataType) for bound in bounds
            )
            df = df.filter(F.col(name).between(lower, upper) | F.isnull(name))
    return df


def _rewrite_affected_files(
    table: StoredTable,
    staged: ParquetDataset,
    deletes: DataFrame,
    keys: Sequence[str],
    candidates: DataFrame | None,
) -> list[str]:
    """Scan the key columns for files that contain a deleted key, and rewrite each once without those rows."""
    if candidates is None:
        return table.commit(staged)
    deletes = allow_broadcast_if_small(deletes)
    files = table.files_of(semi_join(candidates, deletes, keys))
    retained = (
        [table.stage(anti_join(table.stored.read_files(files, True), deletes, keys))]
        if files
        else []
    )
    return table.commit(staged, *retained, files=files)


def get_reload_month_range(
    table: StoredTable, start: date, lookback_months: int, as_of: date
) -> tuple[date, date]:
    """Return the half-open range of whole months that ``load_microbatch`` should replace.

    The initial load covers every month from ``start`` through ``as_of``. Later loads cover the month of ``as_of``
    and the ``lookback_months`` before it.
    """
    is_initial = not table.exists or table.read().isEmpty()
    first_month = (
        month_start(start)
        if is_initial
        else max(month_start(start), month_start(as_of, -lookback_months))
    )
    return first_month, month_start(as_of, 1)


def load_microbatch(
    table: StoredTable,
    source: DataFrame,
    event_date: str,
    months: tuple[date, date],
    is_clustered: bool = False,
) -> list[str]:
    """Overwrite whole months of a table partitioned ``by_month(event_date)``, picking up late-arriving rows.

    A month in the range that no longer has source rows is emptied. See ``StoredTable.stage`` for ``is_clustered``.
    """
    start, end = months
    batch = source.filter((F.col(event_date) >= start) & (F.col(event_date) < end))
    replaced_months = [
        month
        for month in table.partitions
        if start.isoformat() <= month < end.isoformat()
    ]
    return table.commit(
        table.stage(batch, is_clustered=is_clustered), replacing=replaced_months
    )
