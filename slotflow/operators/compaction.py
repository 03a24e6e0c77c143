"""Compact the small files that repeated loads leave in a table's partitions.

Each partition's files are bin-packed to the target size, largest first, and one task rewrites each multi-file bin as a
single file. The driver collects only the names and sizes of files that are small enough to merge.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from slotflow.operators.frames import create_local_df
from slotflow.sources.folders import list_data_files
from slotflow.sources.tables import StoredTable, read_table_tags


def bin_pack(sizes: Mapping[str, int], capacity: int) -> list[list[str]]:
    """Pack items using best-fit decreasing. A bin is added only when no other has room, so no two can be merged."""
    bins: list[list[str]] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for name in sorted(sizes, key=lambda name: (-sizes[name], name)):
        if (index := bisect_left(bins_by_free_space, (sizes[name], 0))) < len(
            bins_by_free_space
        ):
            free_space, bin_id = bins_by_free_space.pop(index)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(name)
        insort(bins_by_free_space, (free_space - sizes[name], bin_id))
    return bins


def compact_table(spark: SparkSession, path: str, target_bytes: int) -> None:
    """Compact an entire published table, regardless of partitioning. Does nothing if the table does not exist.

    Tags from the last load are preserved, so a resubmitted batch is still detected.
    """
    if read_table_tags(spark, path) is not None:
        compact_partitions(StoredTable.as_found(spark, path), None, target_bytes)


def compact_partitions(
    table: StoredTable, partitions: Collection[str] | None, target_bytes: int
) -> None:
    """Merge files until no two in a partition fit within ``target_bytes`` combined. ``None`` selects all partitions.

    A merged file is smaller than its inputs combined, so packing repeats until nothing is left to merge. Rows are
    unchanged, and an already compacted table is not written to. Each pass is committed atomically.
    """
    while bins := _plan_compaction_bins(table, partitions, target_bytes):
        assignments = [
            (name, bin_id) for bin_id, names in enumerate(bins) for name in names
        ]
        files = [unquote(name) for name, _ in assignments]
        df = table.stored.read_files(files, labelled=True).withColumn(
            "_file", table.file_name()
        )
        binned = df.join(
            create_local_df(table.spark, assignments, "_file string, _bin int"), "_file"
        )
        merged = table.stage(
            binned.repartitionById(len(bins), "_bin").drop("_file", "_bin"),
            file_per_task=True,
        )
        if (
            not list_data_files(table.spark, merged.path)
            .filter(F.col("file_size") > 2 * target_bytes)
            .isEmpty()
        ):
            merged.discard()
            raise ValueError(
                f"merging doubles the files of {table.path}; write with the codec that they have"
            )
        table.commit(merged, files=files, same_rows=True)


def _plan_compaction_bins(
    table: StoredTable, partitions: Collection[str] | None, target_bytes: int
) -> list[list[str]]:
    rel_path = F.substring_index("file_path", "/", -2 if table.partition_by else -1)
    partition_dir = F.regexp_extract(rel_path, "(.*)/", 1)
    files = list_data_files(table.spark, table.path)
    if partitions is not None:
        files = files.filter(
            partition_dir.isin(*map(table.stored.folder_name, partitions))
        )
    min_pair_size = F.col("file_size") + F.min("file_size").over(
        Window.partitionBy(partition_dir)
    )
    small_files = files.select(
        partition_dir, rel_path, "file_size", min_pair_size.alias("pair")
    ).filter(F.col("pair") <= target_bytes)
    sizes_by_partition: dict[str, dict[str, int]] = defaultdict(dict)
    for partition, file, size, _ in small_files.collect():
        sizes_by_partition[partition][file] = size
    return [
        names
        for sizes in sizes_by_partition.values()
        for names in bin_pack(sizes, target_bytes)
        if len(names) > 1
    ]
