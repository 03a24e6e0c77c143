"""Stream Parquet files from an inbox directory, and backfill an inbox from existing raw tables."""

import uuid
from collections.abc import Callable, Collection, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from slotflow.functions.dates import local_timestamp
from slotflow.operators.compaction import compact_table
from slotflow.operators.frames import parse_schema, union_by_name
from slotflow.sources.folders import Folder, materialized
from slotflow.sources.reconcile import read_with_lazy_schema_check
from slotflow.sources.schemas import RAW_TABLES
from slotflow.sources.tables import StoredTable

BatchTags = Mapping[str, str]


@dataclass(frozen=True)
class Inbox:
    """A directory of incoming Parquet files, with one subdirectory per raw source.

    Attributes:
        every: Trigger interval, such as ``"5 minutes"``. If unset, the job processes the available files and stops.
        max_files: Maximum number of files per micro-batch. Remaining files are deferred to the next batch.
        compact_to_bytes: Approximate target file size for compaction. Each batch adds files and a table has a single
            writer, so a running job must compact its own tables.
        compact_every: Number of batches between compactions. Lower values leave fewer files, but rewrite undersized
            files more often.
    """

    spark: SparkSession
    folder: str
    every: str | None = None
    max_files: int | None = None
    compact_to_bytes: int | None = None
    compact_every: int = 24

    def __post_init__(self) -> None:
        if self.compact_every < 1:
            raise ValueError(
                f"files cannot be merged every {self.compact_every} batches"
            )

    def stream(self, source: str) -> DataFrame:
        """Return a streaming DataFrame for a source. The query fails if a file is missing a column the job uses."""

        def read_stream(schema: StructType) -> DataFrame:
            reader = self.spark.readStream.schema(schema)
            if self.max_files:
                reader = reader.option("maxFilesPerTrigger", self.max_files)
            return reader.parquet(f"{self.folder}/{source}", recursiveFileLookup=True)

        return read_with_lazy_schema_check(
            read_stream, parse_schema(RAW_TABLES[source])
        )

    def start(
        self,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, BatchTags], None],
        checkpoint_dir: str,
        output_mode: str = "append",
        tables: Collection[str] = (),
    ) -> StreamingQuery:
        """Call ``batch_handler`` for each micro-batch. On restart, Spark replays the last batch with the same tags.

        Each batch is materialized once and processed in the inbox's session, because a stateful stream's session has
        no adaptive query execution to handle skew or size files. ``tables`` lists the paths to compact between batches.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with materialized(batch_df, self.spark) as materialized_df:
                batch_handler(materialized_df, {"batch": str(batch_id)})
            if self.compact_to_bytes and (batch_id + 1) % self.compact_every == 0:
                for path in tables:
                    compact_table(self.spark, path, self.compact_to_bytes)

        return (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(
                **(
                    {"processingTime": self.every}
                    if self.every
                    else {"availableNow": True}
                )
            )
            .start()
        )


def batch_marker() -> Column:
    """Return a timestamp that identifies the micro-batch. It is constant within a batch and stable across replays."""
    return F.current_timestamp()


def append_idempotent(table: StoredTable, df: DataFrame) -> None:
    """Append to a table opened with a batch's tags, unless that batch was already committed before a restart."""
    if not table.is_current:
        table.append(df)


def backfill(
    start_query: Callable[[Inbox, str], StreamingQuery],
    sources: Mapping[str, DataFrame],
    target_dir: str,
    num_periods: int = 3,
) -> None:
    """Replay raw tables through a streaming job in ingestion order.

    The ``loaded_at`` range is split into equal periods. Each is copied to an inbox under the target directory, so
    pass only the columns the job reads. The job then resumes from its checkpoint, processes the period and stops.
    Rerunning after an interruption, or after the tables have grown, copies only the rows missing from the inbox,
    regardless of their timestamps.
    """
    spark = next(iter(sources.values())).sparkSession
    inbox = Inbox(spark, f"{target_dir}/backfill")
    with ExitStack() as stack:
        pending = dict(sources)
        for source in set(sources).intersection(Folder(spark, inbox.folder).names()):
            reader = spark.read.schema(pending[source].schema)
            existing_df = reader.parquet(
                f"{inbox.folder}/{source}", recursiveFileLookup=True
            )
            pending[source] = stack.enter_context(
                materialized(pending[source].exceptAll(existing_df))
            )
        loaded_at = F.coalesce("loaded_at", local_timestamp(datetime.min))
        bounds_df = union_by_name(
            df.select("loaded_at") for df in pending.values()
        ).agg(F.min("loaded_at"), F.max("loaded_at"))
        min_ts, max_ts = (bound or datetime.min for bound in bounds_df.first())
        period_ends = sorted(
            {
                max_ts - (max_ts - min_ts) * remaining / num_periods
                for remaining in range(num_periods)
            }
        )
        for lower, upper in pairwise([None, *map(local_timestamp, period_ends)]):
            in_period = (
                loaded_at <= upper
                if lower is None
                else (loaded_at > lower) & (loaded_at <= upper)
            )
            for source, df in pending.items():
                df.filter(in_period).write.parquet(
                    f"{inbox.folder}/{source}/{uuid.uuid4().hex}"
                )
            start_query(inbox, target_dir).awaitTermination()
