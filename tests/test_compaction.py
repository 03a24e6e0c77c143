"""Test that compaction reduces the file count without changing the rows."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from itertools import chain, combinations

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from slotflow.config import DEFAULTS
from slotflow.operators.compaction import bin_pack
from slotflow.operators.frames import create_local_df
from slotflow.sources.folders import Folder
from slotflow.sources.tables import StoredTable, by_month
from slotflow.warehouse.compaction import compact_closed_months
from slotflow.warehouse.refresh import append_weather
from tests.builders import list_data_files, make_weather_reading, write_raw
from tests.comparison import assert_rows_equal

TABLE_SCHEMA = "site int, day date, value double"
APRIL, MAY, JUNE = (date(2023, month, 1) for month in (4, 5, 6))


def _make_nightly_batch(day_offset: int, num_sites: int) -> list[tuple]:
    rng = random.Random(day_offset)
    return [
        (site, date(2023, 4, 16) + timedelta(day_offset), rng.random())
        for site in range(num_sites)
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.text(max_size=3), st.integers(1, 130)))
def test_bin_pack_respects_capacity_and_leaves_no_mergeable_bins(sizes):
    bins = bin_pack(sizes, 100)
    bin_sizes = [sum(map(sizes.get, names)) for names in bins]
    assert sorted(chain(*bins)) == sorted(sizes)
    assert all(
        bin_size <= 100 or len(names) == 1
        for bin_size, names in zip(bin_sizes, bins, strict=True)
    )
    assert all(a + b > 100 for a, b in combinations(bin_sizes, 2))


def test_compacts_each_closed_month_to_one_file_after_interruption(
    spark, target_dir, stopping
):
    table = StoredTable(spark, target_dir, partition_by=by_month("day", "site"))
    day_offsets = range(50)
    for offset in day_offsets:
        table.append(
            create_local_df(
                spark, _make_nightly_batch(offset, 3), TABLE_SCHEMA
            ).coalesce(1)
        )
    open_month_files = list_data_files(f"{target_dir}/month={JUNE}")
    with stopping(Folder, "move_into", nth=2):
        compact_closed_months(spark, target_dir)
    assert_rows_equal(
        compact_closed_months(spark, target_dir),
        [(APRIL, True, 1, 1), (MAY, True, 1, 1), (JUNE, False, 4, 4)],
    )
    assert_rows_equal(
        pq.read_table(target_dir).drop_columns("month"),
        chain(*(_make_nightly_batch(offset, 3) for offset in day_offsets)),
    )
    files = list_data_files(target_dir)
    compact_closed_months(spark, target_dir)
    assert (
        open_month_files < files == list_data_files(target_dir)
        and StoredTable(spark, target_dir).last_load == table.last_load
    )


def test_partition_above_target_size_leaves_no_mergeable_files(spark, target_dir):
    rows = [
        *chain(*(_make_nightly_batch(offset, 400) for offset in range(15, 47))),
        (1, None, None),
    ]
    target_bytes = 20_000
    table = StoredTable(spark, target_dir, partition_by=by_month("day", "site"))
    table.commit(
        table.stage(
            create_local_df(spark, rows, TABLE_SCHEMA).repartitionByRange(33, "day"),
            file_per_task=True,
        )
    )
    may_stats = compact_closed_months(spark, target_dir, target_bytes).first()
    sizes = sorted(
        file.stat().st_size for file in list_data_files(f"{target_dir}/month={MAY}")
    )
    assert 1 < len(sizes) == may_stats.files_after < may_stats.files_before / 2
    assert sizes[0] + sizes[1] > target_bytes and sizes[-1] <= 2 * target_bytes
    assert_rows_equal(table.read(), rows)


def test_compacts_externally_written_partitions(spark, target_dir):
    rows = [(1, day, 0.5) for day in (MAY, MAY, JUNE)]
    df = create_local_df(spark, rows, TABLE_SCHEMA).selectExpr("*", "day AS month")
    df.write.option("maxRecordsPerFile", 1).parquet(target_dir, partitionBy="month")
    assert_rows_equal(
        compact_closed_months(spark, target_dir),
        [(MAY, True, 2, 1), (JUNE, False, 1, 1)],
    )
    assert_rows_equal(spark.read.parquet(target_dir).drop("month"), rows)


def test_incremental_loads_auto_compact_when_configured(spark, tmp_path, target_dir):
    config = replace(DEFAULTS, compact_to_bytes=1 << 20)
    days = ["05-30", "05-31", "06-01", "06-02"]
    for day in days:
        write_raw(
            tmp_path / f"raw/weather_data/{day}.parquet",
            "weather_data",
            [make_weather_reading(f"2023-{day}T09:00:00")],
        )
        stored_df = append_weather(spark, str(tmp_path / "raw"), target_dir, config)
    assert_rows_equal(
        stored_df.selectExpr("date_format(datetime, 'MM-dd')"), [(day,) for day in days]
    )
    file_counts = Counter(
        file.parent.name for file in list_data_files(f"{target_dir}/fct_weather")
    )
    assert file_counts == {f"month={MAY}": 1, f"month={JUNE}": 2}
