"""Directory utilities for shared cluster storage, built on the Hadoop FileSystem API to support any file system."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from functools import cache
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# The fields of Spark's ``_metadata`` column that uniquely identify a file version.
FILE_IDENTITY_COLUMNS = ("file_path", "file_size", "file_modification_time")

_MOVE_THREADS = 16
_MOVES_PER_THREAD = 32


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting unset; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{(root or _get_local_scratch_dir()).rstrip('/')}/slotflow-{purpose}-{uuid.uuid4().hex}"


@cache
def _get_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="slotflow-")


def resolve_output_dir(spark: SparkSession, target_dir: str | None) -> str:
    """Return a job's output directory: ``target_dir`` if given, otherwise a new scratch directory."""
    return target_dir or new_scratch_dir(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    return ScratchCopy(rows).rows


class ScratchCopy:
    """A DataFrame materialized in its own scratch directory, which ``release`` deletes when no longer needed.

    The data is read back in ``session``, which defaults to the input DataFrame's session.
    """

    def __init__(self, rows: DataFrame, session: SparkSession | None = None) -> None:
        self._path = new_scratch_dir(rows.sparkSession, "step")
        rows.write.parquet(self._path)
        self.rows = (
            (session or rows.sparkSession).read.schema(rows.schema).parquet(self._path)
        )

    def release(self) -> None:
        Folder(self.rows.sparkSession, self._path).discard()


@contextmanager
def materialized(
    rows: DataFrame, session: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a ``with`` block, deleting the scratch copy on exit."""
    scratch_copy = ScratchCopy(rows, session)
    try:
        yield scratch_copy.rows
    finally:
        scratch_copy.release()


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``FILE_IDENTITY_COLUMNS`` of each file Spark would read under ``path``, without opening any."""
    files_df = spark.read.load(without_wildcards(path), "binaryFile").select(
        *(f"_metadata.{c}" for c in FILE_IDENTITY_COLUMNS)
    )
    return files_df.coalesce(int(spark.conf.get("spark.sql.shuffle.partitions")))


def url_to_path(file_url: str) -> str:
    """Decode a percent-encoded file URL from ``_metadata`` into a path."""
    return unquote(file_url)


def without_wildcards(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self.path = spark, path
        self._path_class = self._java("org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    @property
    def size(self) -> int:
        """The file size in bytes. The path must be a file."""
        return self._files.getFileStatus(self._path).getLen()

    @property
    def full_path(self) -> str:
        return self._files.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_class(self._path, name))

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        return (
            self._names(self._files.listStatus(self._path))
            if self._files.exists(self._path)
            else []
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern such as ``*/*.parquet``."""
        statuses = self._files.globStatus(
            self._path_class(f"{without_wildcards(self.path)}/{pattern}")
        )
        return (
            []
            if statuses is None
            else self._names(statuses, depth=pattern.count("/") + 1)
        )

    def walk(self) -> Iterator[str]:
        """Recursively yield the full path of every file."""
        files = self._files.listFiles(self._path, True)
        while files.hasNext():
            yield files.next().getPath().toString()

    def read(self, name: str) -> str:
        stream = self._files.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def head(self, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` from the start of the file. The path must be a file."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readNBytes(max_bytes))

    def write(self, name: str, text: str) -> None:
        """Atomically create or overwrite a small text file."""
        temp_path = self._path_class(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_class = self._java("org.apache.hadoop.fs.FileContext")
        file_context = file_context_class.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(temp_path, self._path_class(self._path, name), options)

    def move_into(self, target_dir: str, entries: Iterable[str] = ("",)) -> None:
        """Move ``entries`` (by default the whole directory) to the same relative paths under ``target_dir``.

        A directory missing from the target is moved in a single rename. Call again to resume an interrupted move.
        """

        def plan_moves(entry: str) -> Iterator[tuple]:
            source, destination = (
                self._path_class(f"{root}/{entry}") for root in (self.path, target_dir)
            )
            if not self._files.exists(destination):
                yield source, destination
            elif self._files.isDirectory(source):
                for name in self._names(self._files.listStatus(source)):
                    yield from plan_moves(f"{entry}/{name}")

        def apply_moves(moves: Iterable[tuple]) -> None:
            for source, destination in moves:
                if not (
                    self._files.mkdirs(destination.getParent())
                    and self._files.rename(source, destination)
                ):
                    raise OSError(
                        f"could not move {source.toString()} to {destination.toString()}"
                    )

        existing_entries = [entry for entry in entries if self.has(entry or ".")]
        first_batch, *other_batches = [
            *batched(
                (move for entry in existing_entries for move in plan_moves(entry)),
                _MOVES_PER_THREAD,
            )
        ] or [()]
        with ThreadPoolExecutor(_MOVE_THREADS) as pool:
            results = pool.map(apply_moves, other_batches)
            apply_moves(first_batch)
            list(results)

    def discard(self) -> None:
        """Recursively delete a working directory. Only use this on a uniquely named one that the caller just created."""
        self._files.delete(self._path, True)

    def _names(self, statuses, depth: int = 1) -> list[str]:
        """Return each path's last ``depth`` segments, joining the paths in the JVM to avoid a slow Py4J call for each."""
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            self._java("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        return [
            "/".join(entry.split("/")[-depth:])
            for entry in joined_paths.split("\0")
            if entry
        ]

    def _java(self, name: str):
        return getattr(self._spark._jvm, name)
