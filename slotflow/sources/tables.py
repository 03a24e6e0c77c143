"""Publish tables as plain Parquet directories using the write-audit-publish pattern.

Any Parquet reader can read a table's current rows from its directory, with partition pruning::

    fct_weather/month=2023-06-01/*.parquet

Each load is written once, to a staging directory under ``_loads/fct_weather``, where it can be audited and rejected
before readers see it. Commit metadata then records the files it supersedes. Those files are moved to
``_loads/fct_weather/superseded`` and the staged files are moved into the table; the next writer completes an
interrupted commit. Published rows are never deleted, so superseded files are retained until their owner expires them.
A table supports one writer at a time and must not be read while its files are being moved.
"""

import copy
import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotflow.operators.checks import SchemaDrift, check_schema_contract
from slotflow.operators.frames import (
    BUCKET_COLUMN,
    parse_schema,
    repartition_for_fanout,
    union_by_name,
)
from slotflow.session import with_settings
from slotflow.sources.folders import Folder, without_wildcards

_COMMIT_METADATA_FILE = "last_load.json"
_WHOLE_TABLE = ""
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Low-order bits of the group ID to ignore when assigning tasks, which colocates adjacent groups in one file.
_LOCALITY_BITS = 10
# The same, for rows processed in the task that writes them. These tasks cannot be split, so they get fewer groups.
_SHARD_BITS = 7
# A task that writes more partitions than this sorts its remaining rows instead of opening more concurrent writers.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# Hex IDs dominate the large fact tables. Zstandard halves their size even at its fastest level; Snappy cannot.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class SchemaDriftError(ValueError):
    """Raised when the columns or types at one or more paths differ from the declared schema."""

    def __init__(self, places: Mapping[str, list[SchemaDrift]]) -> None:
        def format_drift(path: str) -> str:
            return f"columns of {path} differ: " + ", ".join(
                f"{d.column_name} ({d.issue})" for d in places[path]
            )

        super().__init__("; ".join(map(format_drift, places)))
        self.places = dict(places)
        self.drift = [drift for drifts in places.values() for drift in drifts]


class Partitioning(NamedTuple):
    """A table's partition column and the SQL expression for its value: a date, a number or a simple string.

    Files are sorted by the ``order`` columns, the first of which is a numeric group ID such as a venue ID. A load
    writes a group's rows to one file per partition, unless there are too many for one task.
    """

    column: str
    sql: str
    order: Sequence[str] = ()

    def label(self, df: DataFrame) -> Column:
        """Return each row's partition value. ``df`` may supply the column if it cannot be derived from stored ones."""
        return F.coalesce(self._value(df).cast("string"), F.lit(_NULL_PARTITION))

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance rows and add the partition column. Small partitions get one task; large ones get several."""
        file_key = F.hash(
            self._value(df),
            *(F.shiftright(group_col, _LOCALITY_BITS) for group_col in self.order[:1]),
        )
        rebalanced_df = df.withColumn("_file", file_key).hint("rebalance", "_file")
        return rebalanced_df.withColumn(self.column, self.label(df)).drop("_file")

    def share_out(self, df: DataFrame) -> DataFrame:
        """Repartition by ``BUCKET_COLUMN``, a hash of the partition and group ID range. Intended for small groups."""
        bucket = F.hash(F.expr(self.sql), F.shiftright(self.order[0], _SHARD_BITS))
        return repartition_for_fanout(
            df.withColumn(BUCKET_COLUMN, bucket), [BUCKET_COLUMN]
        )

    def _value(self, df: DataFrame) -> Column:
        return F.expr(self.column if self.column in df.columns else self.sql)


def by_month(date_col: str, group_col: str | None = None) -> Partitioning:
    """Partition by ``month``, the first day of a date or timestamp's month, optionally sorting by group and date."""
    return Partitioning(
        "month",
        f"trunc(`{date_col}`, 'month')",
        (group_col, date_col) if group_col else (),
    )


def by_day(date_col: str) -> Partitioning:
    """Partition a table by the ``day`` of a date or timestamp."""
    return Partitioning("day", f"date(`{date_col}`)")


class Audit(NamedTuple):
    """A data quality check that a load must pass before it is published.

    ``judge`` receives the table as it would be after the commit. For a full load, it also receives the row count for
    each of the ``conditions``, collected during the write. If it raises, the table is left unchanged.
    """

    conditions: Sequence[Column]
    judge: Callable[[DataFrame, list[int] | None], None]


class ParquetDataset(NamedTuple):
    """A Parquet directory with a known schema: either a table or a staged load.

    A staged load also has the row ``counts`` for its audit conditions and, if it is incremental, the min/max values
    (``extents``) of its sort columns as strings.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Partitioning | None
    counts: Sequence[int] = ()
    extents: Sequence[tuple[str, str | None, str | None]] = ()

    @property
    def partitions(self) -> list[str]:
        return sorted(
            name.partition("=")[2]
            for name in Folder(self.spark, self.path).names()
            if "=" in name
        )

    @property
    def files(self) -> list[str]:
        """Data file paths, relative to the dataset directory."""
        return Folder(self.spark, self.path).matching(
            "*=*/[^_.]*" if self.partition_by else "[^_.]*"
        )

    def folder_name(self, partition: str) -> str:
        return f"{self.partition_by.column}={partition}"

    def read(
        self, partitions: Iterable[str] | None = None, labelled: bool = False
    ) -> DataFrame:
        """Read all or selected partitions. Filters can reference the partition column even without ``labelled``."""
        if partitions is None:
            return self.read_files([_WHOLE_TABLE], labelled)
        return self.read_files(
            map(self.folder_name, set(partitions).intersection(self.partitions)),
            labelled,
        )

    def read_files(
        self, relative_paths: Iterable[str], labelled: bool = False
    ) -> DataFrame:
        schema = StructType(self.schema.fields[:])
        if self.partition_by:
            schema.add(self.partition_by.column, "string")
        paths = [
            without_wildcards(f"{self.path}/{relative_path}")
            for relative_path in relative_paths
        ]
        reader = self.spark.read.schema(schema)
        df = (
            reader.option("basePath", self.path)
            if paths and self.partition_by
            else reader
        ).parquet(*paths)
        return df if labelled else df.select(*self.schema.names)

    def discard(self) -> None:
        """Discard a newly staged load."""
        Folder(self.spark, self.path).discard()


class StoredTable:
    """A table opened for writing. Opening it completes any interrupted commit.

    Args:
        schema: The published schema as DDL. Data that does not match it is rejected.
        partition_by: The table's partitioning and sort order.
        tags: Recorded with each load, so that a restarted job can determine its progress.
        audit: The data quality check that each load must pass.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Partitioning | None = None,
        tags: Mapping[str, str] | None = None,
        audit: Audit | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.work_dir = _get_work_dir(path)
        self.tags = dict(tags or {})
        self.audit = audit
        self._published = parse_schema(schema) if schema else None
        self._note = _read_commit_metadata(spark, path)
        self._replaces_all = False
        if "unfinished" in self._note:
            self._finish()

    @classmethod
    def as_found(
        cls, spark: SparkSession, path: str, partition_by: Partitioning | None = None
    ) -> "StoredTable":
        """Open a table with its existing partitioning and tags.

        Externally written Parquet is accepted if its partition directories match ``partition_by``.
        """
        table = cls(spark, path)
        if not table.exists:
            folder = Folder(spark, path)
            df = read_table(spark, path)
            partition_cols = {
                name.partition("=")[0] for name in folder.names() if "=" in name
            }
            if partition_cols != set(
                partition_by[:1] if partition_by else ()
            ) or folder.matching("*=*/*=*"):
                raise FileExistsError(
                    f"{path} is partitioned in a way that this job does not know"
                )
            table._note = {
                "schema": df.drop(*partition_cols).schema.jsonValue(),
                "partition_by": partition_by,
            }
        table.partition_by, table.tags = table.stored.partition_by, table.stored_tags
        return table

    @property
    def exists(self) -> bool:
        return bool(self._note)

    @property
    def stored(self) -> ParquetDataset:
        if not self.exists:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return _dataset_from_metadata(self.spark, self.path, self._note)

    @property
    def last_load(self) -> str | None:
        """A load ID that changes whenever the data may have changed."""
        return self._note.get("load")

    @property
    def stored_tags(self) -> dict[str, str]:
        return self._note.get("tags", {})

    @property
    def is_current(self) -> bool:
        """Whether the last load was committed with this instance's tags, meaning the table is already up to date."""
        return bool(self.tags) and self.tags == self.stored_tags

    @property
    def partitions(self) -> list[str]:
        return self.stored.partitions if self.exists else []

    def read(
        self, partitions: Iterable[str] | None = None, labelled: bool = False
    ) -> DataFrame:
        """Read all or selected partitions. The result is valid until a load replaces the underlying files."""
        if self._published and not self.exists:
            return ParquetDataset(
                self.spark, self.path, self._published, self.partition_by
            ).read([], labelled)
        return self.stored.read(partitions, labelled)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the existing partitions that the rows of ``df`` map to."""
        if not (existing_partitions := self.partitions):
            return []
        affected_partitions = (
            df.select(self.partition_by.label(df)).distinct().collect()
        )
        return sorted(
            {name for (name,) in affected_partitions}.intersection(existing_partitions)
        )

    def file_name(self) -> Column:
        """Return the URL-encoded, table-relative file path of each row read from this table."""
        return F.substring_index(
            "_metadata.file_path", "/", -2 if self.partition_by else -1
        )

    def files_of(self, df: DataFrame) -> list[str]:
        """Return the files containing the rows of ``df``, which must be read from this table and only filtered."""
        return sorted(
            unquote(name)
            for (name,) in df.select(self.file_name()).distinct().collect()
        )

    def replace(self, df: DataFrame, is_clustered: bool = False) -> DataFrame:
        """Create or overwrite the table, then read it back. See ``stage`` for ``is_clustered``."""
        target = self.afresh()
        target.commit(
            target.stage(df, is_clustered=True) if is_clustered else target.stage(df)
        )
        self._note = target._note
        return self.read()

    def afresh(self) -> "StoredTable":
        """Return a copy that ignores existing data, so that its next load is a full overwrite."""
        table = copy.copy(self)
        table._note, table._replaces_all = {}, self.exists or self._replaces_all
        return table

    def append(self, df: DataFrame) -> list[str]:
        return self.commit(self.stage(df))

    def require_fit(self, schema: StructType) -> None:
        """Raise ``SchemaDriftError`` unless ``schema`` matches both the published and the stored schema."""
        for expected in (self._published, self.exists and self.stored.schema):
            if expected and (drift := check_schema_contract(schema, expected)):
                raise SchemaDriftError({self.path: drift})

    def stage(
        self, df: DataFrame, file_per_task: bool = False, is_clustered: bool = False
    ) -> ParquetDataset:
        """Write ``df`` to a staging directory. The table does not change until the load is committed.

        ``file_per_task`` skips the shuffle, and each task writes one file per partition. ``is_clustered`` indicates
        that each task holds few partitions; it also skips the shuffle, and sorts only if the partitioning defines a
        sort order. Rows bucketed by ``Partitioning.share_out`` are treated as clustered.
        """
        if BUCKET_COLUMN in df.columns:
            df, is_clustered = df.drop(BUCKET_COLUMN), True
        layout = self.partition_by
        schema = StructType(
            [field for field in df.schema if not layout or field.name != layout.column]
        )
        self.require_fit(schema)
        if self.exists and (self.stored.partition_by or ())[:2] != (layout or ())[:2]:
            raise ValueError(
                f"{self.path} is stored in other partitions, so it can only be replaced whole"
            )
        if (
            not (self.exists or self._replaces_all)
            and Folder(self.spark, self.path).names()
        ):
            raise FileExistsError(
                f"{self.path} holds files that were not published by this library"
            )

        staging_path = f"{self.work_dir}/staged-{uuid.uuid4().hex}"
        sort_cols = layout.order if layout and self.exists else ()
        count_exprs = (
            [F.count_if(condition) for condition in self.audit.conditions]
            if self.audit
            else []
        )
        min_max_exprs = [
            agg_fn(name).cast("string")
            for agg_fn in (F.min, F.max)
            for name in sort_cols
        ]
        options = {"maxRecordsPerFile": 0} if file_per_task else {}
        output_df = _arrange_for_write(df, layout, file_per_task, is_clustered)
        metrics = _write(
            output_df,
            staging_path,
            layout and layout.column,
            [*min_max_exprs, *count_exprs],
            options,
        )
        column_bounds = list(
            zip(sort_cols, metrics, metrics[len(sort_cols) :], strict=False)
        )
        return ParquetDataset(
            self.spark,
            staging_path,
            self._published or schema,
            layout,
            metrics[len(min_max_exprs) :],
            column_bounds,
        )

    def commit(
        self,
        *staged: ParquetDataset,
        replacing: Iterable[str] = (),
        files: Iterable[str] = (),
        same_rows: bool = False,
    ) -> list[str]:
        """Publish the staged loads, superseding the partitions in ``replacing`` and the given ``files``.

        Returns the table-relative paths of the new data. Set ``same_rows`` when only the file layout changes; this
        preserves the load ID so that results derived from the data remain valid.
        """
        superseded = [*map(staged[0].folder_name, replacing), *files]
        commit_id = uuid.uuid4().hex
        if self.audit:
            self._judge(staged, superseded)
        added_paths = (
            [file for load in staged for file in load.files]
            if self.exists
            else [_WHOLE_TABLE]
        )
        pending_commit = {
            "name": commit_id,
            "staged": [load.path.rpartition("/")[2] for load in staged],
            "superseded": [_WHOLE_TABLE] if self._replaces_all else superseded,
        }
        metadata = {
            "schema": staged[0].schema.jsonValue(),
            "partition_by": self.partition_by,
            "tags": self.tags,
        }
        self._write_note(
            {
                "load": self.last_load if same_rows else commit_id,
                "unfinished": pending_commit,
                **metadata,
            }
        )
        self._finish(
            has_files=not self.partition_by or any(load.partitions for load in staged)
        )
        for load in staged:
            load.discard()
        return added_paths

    def _judge(
        self, staged: Sequence[ParquetDataset], superseded: Sequence[str]
    ) -> None:
        dfs = [load.read() for load in staged]
        counts = None
        if self.exists:
            file_col = self.file_name()
            excluded_paths = [quote(path, safe="/=") for path in superseded]
            dfs.append(
                self.read().filter(
                    ~(
                        file_col.isin(excluded_paths)
                        | F.substring_index(file_col, "/", 1).isin(excluded_paths)
                    )
                )
            )
        else:
            counts = [
                sum(per_load_counts)
                for per_load_counts in zip(
                    *(load.counts for load in staged), strict=True
                )
            ]
        try:
            self.audit.judge(union_by_name(dfs), counts)
        except Exception:
            for load in staged:
                load.discard()
            raise

    def _finish(self, has_files: bool = False) -> None:
        """Complete the pending commit by archiving superseded files and moving staged files into the table.

        Both moves are idempotent, and the metadata written between them prevents a retry from archiving new files.
        """
        metadata, table = dict(self._note), self.stored
        pending_commit = metadata.pop("unfinished")
        if pending_commit["superseded"]:
            Folder(self.spark, self.path).move_into(
                f"{self.work_dir}/superseded/{pending_commit['name']}",
                pending_commit["superseded"],
            )
            self._write_note(
                {**metadata, "unfinished": {**pending_commit, "superseded": []}}
            )
        for name in pending_commit["staged"]:
            Folder(self.spark, f"{self.work_dir}/{name}").move_into(self.path)
        # An empty table still needs one file so that readers can infer its schema.
        if table.partition_by and not (has_files or table.files):
            table.read([]).write.parquet(
                f"{self.path}/{table.folder_name(_NULL_PARTITION)}", "append"
            )
        self._write_note(metadata)

    def _write_note(self, metadata: dict) -> None:
        Folder(self.spark, self.work_dir).write(
            _COMMIT_METADATA_FILE, json.dumps(metadata, sort_keys=True)
        )
        self._note, self._replaces_all = metadata, False


def _arrange_for_write(
    df: DataFrame, layout: Partitioning | None, file_per_task: bool, is_clustered: bool
) -> DataFrame:
    if not layout:
        return df
    df = (
        df.withColumn(layout.column, layout.label(df))
        if file_per_task or is_clustered
        else layout.cluster(df)
    )
    if is_clustered and not layout.order:
        return with_settings(df, _UNSORTED_WRITE_CONF)
    return df.sortWithinPartitions(layout.column, *layout.order)


def _write(
    df: DataFrame,
    path: str,
    partition_by: str | None,
    metrics: Sequence[Column],
    options: dict,
) -> list:
    """Write ``df`` to a new directory and return the aggregate metrics observed during the write."""
    observation = Observation()
    named_metrics = {f"measure_{index}": metric for index, metric in enumerate(metrics)}
    if named_metrics:
        df = df.observe(
            observation, *(metric.alias(name) for name, metric in named_metrics.items())
        )
    df.write.options(**_COMPRESSION_OPTIONS, **options).parquet(
        path, partitionBy=partition_by
    )
    observed = observation.get if named_metrics else {}
    return [observed[name] for name in named_metrics]


def _get_work_dir(path: str) -> str:
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_loads/{name}"


def _read_commit_metadata(spark: SparkSession, path: str) -> dict:
    folder = Folder(spark, _get_work_dir(path))
    return (
        json.loads(folder.read(_COMMIT_METADATA_FILE))
        if folder.has(_COMMIT_METADATA_FILE)
        else {}
    )


def _dataset_from_metadata(
    spark: SparkSession, path: str, metadata: dict
) -> ParquetDataset:
    layout = metadata["partition_by"] and Partitioning(*metadata["partition_by"])
    return ParquetDataset(spark, path, StructType.fromJson(metadata["schema"]), layout)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Create or overwrite a table that has no published schema, then read it back."""
    return StoredTable(df.sparkSession, path).replace(df)


def read_table_tags(spark: SparkSession, path: str) -> dict[str, str] | None:
    """Return the tags of a table's last load, or ``None`` if it was never published. Read-only."""
    return _read_commit_metadata(spark, path).get("tags")


def require_complete_load(spark: SparkSession, path: str) -> dict:
    """Return the commit metadata (empty for externally written Parquet), or raise if a commit is incomplete."""
    metadata = _read_commit_metadata(spark, path)
    if "unfinished" in metadata:
        raise OSError(
            f"a load of {path} has not finished; running its job again completes it"
        )
    return metadata


def read_table(spark: SparkSession, path: str, labelled: bool = False) -> DataFrame:
    """Read a table like ``spark.read.parquet``, but raise if a commit is incomplete. Read-only.

    The partition column is included only if ``labelled``; a filter like ``month = '2023-06-01'`` works either way.
    """
    metadata = require_complete_load(spark, path)
    if not Folder(spark, path).names():
        raise FileNotFoundError(f"no table has been published at {path}")
    return (
        _dataset_from_metadata(spark, path, metadata).read(labelled=labelled)
        if metadata
        else spark.read.parquet(path)
    )
