"""Test stored tables and incremental load strategies."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from slotflow import read_table
from slotflow.operators import incremental
from slotflow.operators.frames import create_local_df
from slotflow.sources.folders import Folder, new_scratch_dir
from slotflow.sources.tables import (
    Audit,
    Partitioning,
    SchemaDriftError,
    StoredTable,
    by_month,
)
from tests.builders import list_data_files, corrupt_parquet_file
from tests.comparison import assert_rows_equal

TABLE_SCHEMA = "site int, day date, value string"
KEY_COLUMNS = ["site", "day"]
FEBRUARY, APRIL, JUNE_1, JUNE_2, JUNE_3 = (
    date(2023, *day) for day in [(2, 9), (4, 9), (6, 1), (6, 2), (6, 3)]
)
TARGET_ROWS = [(1, APRIL, "old"), (1, JUNE_1, "old"), (1, JUNE_2, "old")]
SOURCE_ROWS = [
    (1, APRIL, "new"),
    (1, JUNE_2, None),
    (1, JUNE_3, "new"),
    (2, FEBRUARY, "new"),
]


@pytest.fixture
def table(spark, target_dir) -> StoredTable:
    stored_table = StoredTable(spark, target_dir, partition_by=by_month("day"))
    stored_table.replace(create_local_df(spark, TARGET_ROWS, TABLE_SCHEMA))
    return stored_table


@pytest.fixture
def source(spark):
    return create_local_df(spark, SOURCE_ROWS, TABLE_SCHEMA)


def test_scratch_dir_is_under_shared_checkpoint_dir(spark):
    assert new_scratch_dir(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_reading_unpublished_table_raises(spark, target_dir):
    with pytest.raises(FileNotFoundError, match="no table"):
        read_table(spark, target_dir)


def test_parquet_readers_see_current_rows_and_can_prune_partitions(
    spark, table, source
):
    incremental.load_merge(table, source, KEY_COLUMNS)
    expected_rows = [TARGET_ROWS[1], *SOURCE_ROWS]
    assert_rows_equal(spark.read.parquet(table.path).drop("month"), expected_rows)
    assert_rows_equal(pq.read_table(table.path).drop_columns("month"), expected_rows)
    for df in (spark.read.parquet(table.path), read_table(spark, table.path)):
        plan = (
            df.filter("month = '2023-06-01'")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert "PartitionFilters: [isnotnull(month" in plan
    table.replace(source.filter("site = 2"))
    assert_rows_equal(spark.read.parquet(table.path).drop("month"), SOURCE_ROWS[3:])
    table.replace(source.limit(0))
    assert spark.read.parquet(table.path).count() == 0
    assert not list(Path(table.work_dir).glob("staged-*"))


def test_replace_does_not_overwrite_unmanaged_files(spark, tmp_path, source):
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        StoredTable(spark, str(tmp_path / "theirs")).replace(source)
    assert (tmp_path / "theirs" / "notes.txt").exists()


def test_failed_write_leaves_table_unchanged(spark, table, source):
    failing_df = source.repartition(2).withColumn(
        "value", F.expr("IF(site = 2, raise_error('disk full'), value)")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert_rows_equal(table.read(), TARGET_ROWS)
    assert_rows_equal(read_table(spark, table.path), TARGET_ROWS)


@pytest.mark.parametrize(
    ("step", "nth"), [("move_into", 1), ("write", 2), ("move_into", 2), ("write", 3)]
)
@pytest.mark.parametrize("unit", ["table", "partition", "files"])
def test_interrupted_commit_is_recovered_on_reopen(
    spark, table, source, stopping, unit, step, nth
):
    load, retained_rows = {
        "table": (lambda: table.replace(source), []),
        "partition": (
            lambda: table.commit(table.stage(source), replacing=["2023-04-01"]),
            TARGET_ROWS[1:],
        ),
        "files": (
            lambda: incremental.load_delete_insert(table, source, KEY_COLUMNS),
            TARGET_ROWS[1:2],
        ),
    }[unit]
    with stopping(Folder, step, nth=nth):
        load()
    with pytest.raises(OSError, match="not finished"):
        read_table(spark, table.path)
    StoredTable(spark, table.path)
    assert_rows_equal(read_table(spark, table.path), retained_rows + SOURCE_ROWS)


def test_replace_writes_once_and_retains_previous_version(
    spark, table, source, monkeypatch
):
    write_calls = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args, **kwargs: write_calls.append(original_write(*args, **kwargs)),
    )
    assert_rows_equal(table.replace(source), SOURCE_ROWS)
    (superseded_dir,) = Path(table.work_dir, "superseded").iterdir()
    assert len(write_calls) == 1
    assert_rows_equal(
        spark.read.parquet(str(superseded_dir)).drop("month"), TARGET_ROWS
    )


@pytest.mark.parametrize(
    ("load", "staying"),
    [
        (StoredTable.replace, []),
        (lambda *args: incremental.load_merge(*args, KEY_COLUMNS), TARGET_ROWS[1:2]),
    ],
)
def test_audit_sees_pending_table_state_and_can_reject_commit(
    spark, table, source, load, staying
):
    def reject_commit(df, counts):
        assert_rows_equal(df, SOURCE_ROWS + staying)
        assert counts == (None if staying else [1, 0])
        assert_rows_equal(spark.read.parquet(table.path).drop("month"), TARGET_ROWS)
        raise PermissionError("refused")

    files_before, table.audit = list_data_files(table.path), Audit(
        [F.isnull("value"), F.col("value") == "old"], reject_commit
    )
    with pytest.raises(PermissionError):
        load(table, source)
    assert list_data_files(
        StoredTable(spark, table.path).path
    ) == files_before and not list_data_files(table.work_dir)


def test_single_key_merge_rewrites_one_file_and_reads_only_footers_of_others(
    spark, target_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "100")
    rows = [(site, day, "old") for day in (JUNE_1, JUNE_2) for site in range(500)]
    table = StoredTable(session, target_dir, partition_by=by_month("day", "site"))
    table.replace(create_local_df(session, rows, TABLE_SCHEMA))
    sites_by_file = {
        file: set(pq.read_table(file)["site"].to_pylist())
        for file in list_data_files(target_dir)
    }
    (matched_file,) = (file for file, sites in sites_by_file.items() if 77 in sites)
    for file in sites_by_file.keys() - {matched_file}:
        corrupt_parquet_file(file)
        file.with_name(f".{file.name}.crc").unlink()
    incremental.load_merge(
        table,
        create_local_df(session, [(77, JUNE_2, "new")], TABLE_SCHEMA),
        KEY_COLUMNS,
    )
    assert len(sites_by_file) == 10 and sites_by_file.keys() - list_data_files(
        target_dir
    ) == {matched_file}
    assert_rows_equal(
        table.read().filter("site = 77"), [(77, JUNE_1, "old"), (77, JUNE_2, "new")]
    )
    assert table.read().filter("site BETWEEN 50 AND 99").count() == 100


def test_merge_into_unpartitioned_table_rewrites_only_matched_files(
    spark, tmp_path, source
):
    table = StoredTable(spark, str(tmp_path / "a [b] 1%"))
    table.append(create_local_df(spark, TARGET_ROWS[1:2], TABLE_SCHEMA))
    unmatched_files = list_data_files(table.path)
    table.append(create_local_df(spark, TARGET_ROWS[::2], TABLE_SCHEMA))
    incremental.load_merge(table, source, KEY_COLUMNS)
    assert_rows_equal(table.read(), [TARGET_ROWS[1], *SOURCE_ROWS])
    assert unmatched_files < list_data_files(table.path)


@pytest.mark.parametrize(
    "columns",
    [["site", "day"], ["*", "1 AS more"], ["bigint(site) AS site", "day", "value"]],
)
def test_schema_drift_is_rejected(spark, table, source, columns):
    drifted_df = source.selectExpr(*columns)
    writes = [
        lambda: StoredTable(spark, table.path, TABLE_SCHEMA).replace(drifted_df),
        lambda: incremental.load_append(
            table, drifted_df, incremental.Watermarks(table, *KEY_COLUMNS)
        ),
        lambda: incremental.load_delete_insert(table, drifted_df, KEY_COLUMNS),
        lambda: incremental.load_merge(table, drifted_df, KEY_COLUMNS),
        lambda: incremental.load_microbatch(
            table, drifted_df, "day", (date(2023, 1, 1), JUNE_1)
        ),
    ]
    for write in writes:
        with pytest.raises(SchemaDriftError):
            write()
    assert_rows_equal(read_table(spark, table.path), TARGET_ROWS)


def test_merge_rejects_mismatched_partitioning(spark, table, source):
    table_by_site = StoredTable(
        spark, table.path, partition_by=Partitioning("place", "site")
    )
    with pytest.raises(ValueError, match="other partitions"):
        incremental.load_merge(table_by_site, source, KEY_COLUMNS)
    table_by_site.replace(source)
    incremental.load_merge(table_by_site, source, KEY_COLUMNS)
    assert_rows_equal(
        read_table(spark, table.path).filter("place = 2"), SOURCE_ROWS[3:]
    )


def test_append_loads_only_rows_above_group_watermark(table, source):
    files_before = set(table.read().inputFiles())
    for _ in range(2):
        incremental.load_append(
            table, source, incremental.Watermarks(table, *KEY_COLUMNS)
        )
        assert_rows_equal(
            table.read(), [*TARGET_ROWS, (1, JUNE_3, "new"), (2, FEBRUARY, "new")]
        )
    assert files_before < set(table.read().inputFiles())


@pytest.mark.parametrize(
    "load", [incremental.load_delete_insert, incremental.load_merge]
)
def test_lookback_reloads_recent_days_without_rewriting_other_partitions(
    table, source, load
):
    april_files = table.read(["2023-04-01"]).inputFiles()
    for _ in range(2):
        load(
            table,
            incremental.Watermarks(table, *KEY_COLUMNS, lookback_days=1).newer(source),
            KEY_COLUMNS,
        )
        assert_rows_equal(table.read(), TARGET_ROWS[:2] + SOURCE_ROWS[1:])
    assert table.read(["2023-04-01"]).inputFiles() == april_files


def test_insert_only_merge_does_not_rewrite_partitions(table, source):
    files_before = set(table.read().inputFiles())
    incremental.load_merge(
        table, incremental.Watermarks(table, *KEY_COLUMNS).newer(source), KEY_COLUMNS
    )
    assert files_before < set(table.read().inputFiles())


def test_persisted_watermarks_avoid_table_scan(table, source):
    watermarks = incremental.Watermarks(table, *KEY_COLUMNS)
    watermarks.advance(incremental.load_append(table, source, watermarks))
    for file in Path(table.path).rglob("*.parquet"):
        file.write_text("made unreadable for the test")
    assert incremental.Watermarks(table, *KEY_COLUMNS).newer(source).isEmpty()


def test_watermarks_advance_across_loads_and_recover_from_interrupted_commit(
    spark, table, stopping
):
    def load_day(day: date) -> None:
        watermarks = incremental.Watermarks(table, *KEY_COLUMNS)
        watermarks.advance(
            incremental.load_append(
                table,
                create_local_df(spark, [(2, day, "new")], TABLE_SCHEMA),
                watermarks,
            )
        )

    load_day(FEBRUARY)
    load_day(APRIL)
    with stopping(StoredTable, "commit", "marks"):
        load_day(JUNE_1)
    load_day(JUNE_1)
    assert_rows_equal(
        table.read(),
        TARGET_ROWS + [(2, day, "new") for day in (FEBRUARY, APRIL, JUNE_1)],
    )
    assert incremental.Watermarks(table, *KEY_COLUMNS).newer(table.read()).isEmpty()


def test_append_is_idempotent_for_null_group_key(spark, table):
    for _ in range(2):
        df = create_local_df(spark, [(None, JUNE_1, "new")], TABLE_SCHEMA)
        incremental.load_append(table, df, incremental.Watermarks(table, *KEY_COLUMNS))
    assert_rows_equal(table.read(), [*TARGET_ROWS, (None, JUNE_1, "new")])


def test_merge_key_matching_is_null_safe(spark, table):
    for value in ("first", "second"):
        incremental.load_merge(
            table,
            create_local_df(spark, [(None, None, value)], TABLE_SCHEMA),
            KEY_COLUMNS,
        )
    assert_rows_equal(table.read(), [*TARGET_ROWS, (None, None, "second")])


def test_merge_rejects_duplicate_keys(spark, table, source):
    with pytest.raises(incremental.DuplicateKeyError):
        incremental.load_merge(table, source.union(source), KEY_COLUMNS)
    assert_rows_equal(read_table(spark, table.path), TARGET_ROWS)


def test_microbatch_overwrites_months_in_range_and_ignores_others(spark, table):
    rows = [
        (1, FEBRUARY, "late"),
        (1, date(2023, 6, 30), "new"),
        (1, date(2023, 7, 1), "early"),
    ]
    month_range = incremental.get_reload_month_range(table, date(2023, 1, 1), 3, JUNE_3)
    incremental.load_microbatch(
        table, create_local_df(spark, rows, TABLE_SCHEMA), "day", month_range
    )
    assert_rows_equal(table.read(), [rows[1]])


def test_append_to_empty_table_loads_all_rows(table, source):
    table.replace(source.limit(0))
    incremental.load_append(table, source, incremental.Watermarks(table, *KEY_COLUMNS))
    assert_rows_equal(table.read(), SOURCE_ROWS)
