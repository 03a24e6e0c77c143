"""Small-file compaction for the closed monthly partitions of fact tables."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.operators.compaction import compact_partitions
from slotflow.operators.frames import create_local_df
from slotflow.plans.schemas import TABLE_CONTRACTS
from slotflow.sources.folders import list_data_files
from slotflow.sources.tables import Partitioning, StoredTable

TARGET_FILE_BYTES = 128 << 20

_MONTH_PARTITIONING = Partitioning("month", "month")


def compact_closed_months(
    spark: SparkSession, table_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the files left by nightly loads in every monthly partition of a fact table except the latest.

    The latest month is skipped because it is still receiving data. Rows are unchanged and later loads are unaffected.
    Returns one row per ``month`` with ``is_closed``, ``files_before`` and ``files_after``.
    """
    contract = TABLE_CONTRACTS.get(table_dir.rstrip("/").rpartition("/")[2])
    table = StoredTable.as_found(
        spark, table_dir, contract.partition_by if contract else _MONTH_PARTITIONING
    )
    if not table.partition_by or table.partition_by.column != "month":
        raise ValueError(f"{table_dir} is not partitioned by month")
    files_before = _count_files_per_month(table)
    closed_months = sorted(files_before)[:-1]
    compact_partitions(table, closed_months, target_bytes)
    files_after = _count_files_per_month(table)
    rows = (
        (
            date.fromisoformat(month),
            month in closed_months,
            files_before[month],
            files_after[month],
        )
        for month in sorted(files_before)
    )
    return create_local_df(
        spark,
        rows,
        "month date, is_closed boolean, files_before bigint, files_after bigint",
    )


def _count_files_per_month(table: StoredTable) -> Counter[str]:
    """Count data files per monthly partition, excluding the partition for null dates."""
    month = F.regexp_extract("file_path", "/month=([0-9-]+)/[^/]*$", 1).alias("month")
    return Counter(
        dict(
            list_data_files(table.spark, table.path)
            .groupBy(month)
            .count()
            .filter("month <> ''")
            .collect()
        )
    )
