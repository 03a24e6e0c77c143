"""File skipping for incremental loads of raw sources.

A date filter is not enough: a single new or long-closed venue would require reading every date. Instead, each raw file
is indexed once with its maximum cursor value per venue, and the index is joined to the watermarks.

The index also grows with the history, so entries that the watermarks have passed move to a ``settled`` partition, which
is read again only if the watermarks may have moved backwards.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotflow.operators.frames import union_by_name
from slotflow.operators.incremental import Watermarks
from slotflow.operators.joins import semi_join
from slotflow.plans.club import Club
from slotflow.sources.folders import FILE_IDENTITY_COLUMNS, list_data_files, url_to_path
from slotflow.sources.raw import (
    is_loaded_by,
    is_dated_on_or_after,
    scan_source,
    resolve_source_path,
)
from slotflow.sources.tables import Partitioning, StoredTable

# Entry kinds: "file" records a file as indexed, even if empty; "pending" and "settled" are per file and venue.
_FILE = "file"
_PENDING = "pending"
_SETTLED = "settled"


class RawFileIndex:
    """File index for one raw source, stored next to the watermarked table. ``cursor`` is a raw row's date or timestamp.

    A file is new if its name, size or modification time is. New files are validated against the declared schema and
    are not reopened unless they have rows above their venue's watermark. Only the paths of new and selected files are
    collected to the driver. A source supplied to the club as a DataFrame has no files and is read in full.
    """

    def __init__(
        self, club: Club, source: str, watermarks: Watermarks, cursor: Column
    ) -> None:
        self._club = club
        self._source = source
        self._marks = watermarks
        self._cursor = cursor
        path = f"{watermarks.table.work_dir}/{source}_files"
        self._table = StoredTable(
            club.spark, path, None, Partitioning("kind", "kind"), watermarks.terms
        )
        self._has_files = not club.is_given(source)
        if self._has_files:
            self._files = list_data_files(
                club.spark, resolve_source_path(club.spark, club.source_dir, source)
            )

    def update(self) -> None:
        """If there are new files, index them and mark the entries that the watermarks have passed as settled."""
        if not self._has_files:
            return
        club, table, new_files, paths = self._club, self._table, self._files, None
        if table.exists:
            new_files = new_files.join(
                table.read([_FILE]), list(FILE_IDENTITY_COLUMNS), "left_anti"
            )
            if not (
                paths := [url_to_path(row.file_path) for row in new_files.collect()]
            ):
                return
        raw_df = scan_source(club.spark, club.source_dir, self._source, files=paths)
        entries = raw_df.groupBy(
            *(f"_metadata.{name}" for name in FILE_IDENTITY_COLUMNS), "venue_id"
        ).agg(
            F.max(self._cursor).alias(self._marks.cursor),
            F.min("loaded_at").alias("loaded_at"),
        )
        if candidate_kinds := self._open_kinds():
            entries = entries.unionByName(table.read(candidate_kinds))
        kind = F.when(self._marks.is_above("mark"), _PENDING).otherwise(_SETTLED)
        classified_df = (
            self._marks.with_mark(entries, "mark").withColumn("kind", kind).drop("mark")
        )
        staged = table.stage(
            union_by_name([classified_df, new_files.withColumn("kind", F.lit(_FILE))]),
            file_per_task=True,
        )
        table.commit(staged, replacing=candidate_kinds)

    def unmarked_venues(self) -> DataFrame:
        """Return rows covering every source ``venue_id`` without a watermark, and possibly other source venues."""
        return self._open_lines() if self._is_in_use else self._club[self._source]

    def rows_above_marks(self, venues: DataFrame | None = None) -> DataFrame:
        """Return a superset of the raw rows above the watermarks, considering only ``venues`` if given."""
        club, watermarks = self._club, self._marks
        if not self._is_in_use:
            return club[self._source]
        entries = self._open_lines().dropna(subset=watermarks.cursor)
        if venues is not None:
            entries = semi_join(entries, venues, ["venue_id"])
        min_date = F.expr(f"min(coalesce(date(mark), DATE '{date.min}')) AS since")
        selected_files = (
            watermarks.with_mark(entries, "mark")
            .filter(watermarks.is_above("mark"))
            .groupBy("file_path")
            .agg(min_date)
            .collect()
        )
        paths = [url_to_path(row.file_path) for row in selected_files]
        raw_df = scan_source(
            club.spark,
            club.source_dir,
            self._source,
            club.loaded_through,
            paths,
            is_checked=True,
        )
        return raw_df.filter(
            is_dated_on_or_after(
                self._source,
                min((row.since for row in selected_files), default=date.min),
            )
        )

    @property
    def _is_in_use(self) -> bool:
        return self._has_files and self._marks.table.exists

    def _open_kinds(self) -> set[str]:
        kinds = (
            {_PENDING}
            if self._marks.are_no_lower_than(self._table.stored_tags)
            else {_PENDING, _SETTLED}
        )
        return kinds.intersection(self._table.partitions)

    def _open_lines(self) -> DataFrame:
        """Return the index entries that may be above the watermarks, for files that still exist."""
        entries = self._table.read(self._open_kinds()).join(
            self._files, list(FILE_IDENTITY_COLUMNS), "left_semi"
        )
        return (
            entries.filter(is_loaded_by(self._club.loaded_through))
            if self._club.loaded_through
            else entries
        )
