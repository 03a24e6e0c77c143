"""Recursive file listing that includes the hidden and empty files Spark's readers skip.

The traversal is breadth-first: executors list all directories at one depth in parallel, and each level is materialized
before the next. The driver only checks whether another level exists. Executors list with pyarrow; if pyarrow cannot
access the directory, the listing falls back to Hadoop and streams through the driver in batches.
"""

import logging
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.operators.frames import (
    create_local_df,
    repartition_for_fanout,
    union_by_name,
)
from slotflow.sources.folders import Folder, materialize

logger = logging.getLogger(__name__)

_LISTING_BATCH_SIZE = 50_000


def list_files(spark: SparkSession, root_dir: str) -> DataFrame:
    """List files recursively, with each ``file_path`` formatted as in Spark's ``binaryFile`` source.

    ``is_hidden`` is true if any path component below the root starts with an underscore or a dot.
    """
    root = Folder(spark, root_dir)
    uri = root.uri.replace("s3a://", "s3://", 1)
    files_df = union_by_name(
        _list_by_depth(spark, uri)
        if _is_accessible_via_arrow(uri)
        else _list_in_batches(spark, root)
    )
    file_path = F.concat(F.lit(root.full_path), "name")
    return files_df.select(
        file_path.alias("file_path"), F.col("name").rlike("/[_.]").alias("is_hidden")
    )


def _is_accessible_via_arrow(uri: str) -> bool:
    try:
        file_system, path = FileSystem.from_uri(uri)
        return file_system.get_file_info(path).type == FileType.Directory
    except (pa.ArrowException, OSError) as error:
        logger.info("the executors cannot list %s: %s", uri, error)
        return False


def _list_by_depth(spark: SparkSession, uri: str) -> Iterator[DataFrame]:
    """Yield one DataFrame of files per depth, where ``name`` is the path relative to the root."""

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for folder in (name for batch in batches for name in batch["name"].to_pylist()):
            entries = file_system.get_file_info(
                FileSelector(root.rstrip("/") + folder, allow_not_found=True)
            )
            for entry_batch in batched(entries, _LISTING_BATCH_SIZE):
                names = [f"{folder}/{entry.base_name}" for entry in entry_batch]
                folder_flags = [
                    entry.type == FileType.Directory for entry in entry_batch
                ]
                yield pa.record_batch({"name": names, "is_folder": folder_flags})

    folders_df = create_local_df(spark, [("",)], "name string")
    while not folders_df.isEmpty():
        entries_df = materialize(
            repartition_for_fanout(folders_df, ["name"]).mapInArrow(
                list_entries, "name string, is_folder boolean"
            )
        )
        yield entries_df.filter("NOT is_folder").select("name")
        folders_df = entries_df.filter("is_folder").select("name")


def _list_in_batches(spark: SparkSession, root: Folder) -> Iterator[DataFrame]:
    yield create_local_df(spark, [], "name string")
    prefix = root.full_path
    for paths in batched(root.walk(), _LISTING_BATCH_SIZE):
        yield materialize(
            create_local_df(
                spark, ((path.removeprefix(prefix),) for path in paths), "name string"
            )
        )
