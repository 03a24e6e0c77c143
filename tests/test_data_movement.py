"""Check which data is collected to the driver or shuffled during loads and data tests."""

import hashlib
import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from slotflow import Club
from slotflow.operators.checks import check_foreign_key, compare_partitioned
from slotflow.operators.frames import create_local_df
from slotflow.operators.incremental import load_delete_insert, apply_row_diff
from slotflow.plans.publish import open_table, publish
from slotflow.quality.keys import compute_key_profile, profile_published_table
from slotflow.sources.tables import StoredTable, by_month
from slotflow.streaming.bookings import stream_daily_court_stats
from slotflow.warehouse.build import WarehouseBuild
from slotflow.warehouse.loads import INCREMENTAL_LOADERS, extend_member_history
from slotflow.warehouse.refresh import refresh_facts
from slotflow.warehouse.replay import replayed_dashboard_feed
from tests.builders import (
    make_booking,
    list_data_files,
    make_member,
    make_weather_reading,
)
from tests.comparison import assert_rows_equal, assert_matches_table

JUNE = date(2023, 6, 1)


def _plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame subsequently written to Parquet or collected."""
    captured_plans = []
    df_class = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = df_class.collect

    def write_spy(writer, *args, **kwargs):
        captured_plans.append(_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    def collect_spy(df):
        captured_plans.append(_plan(df))
        return original_collect(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    monkeypatch.setattr(df_class, "collect", collect_spy)
    return captured_plans


def _filter_plans(pattern: str, plans: list[str]) -> list[str]:
    return [plan for plan in plans if re.search(pattern, plan)]


def _get_shuffled_columns(df: DataFrame) -> list[str]:
    """Return the input columns of each shuffle in the physical plan."""
    formatted_plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", formatted_plan)


def test_many_keys_in_a_small_file_are_not_broadcast(spark, target_dir, plans):
    keys_df = spark.range(150_000).selectExpr(
        "id div 400 AS site", "id % 400 AS place", f"DATE '{JUNE}' AS day"
    )
    table = StoredTable(spark, target_dir, partition_by=by_month("day"))
    table.replace(keys_df.selectExpr("*", "'old' AS value"))
    load_delete_insert(
        table,
        keys_df.filter("site > 0").selectExpr("*", "'new' AS value"),
        keys_df.columns,
    )
    assert not _filter_plans("Broadcast", plans)
    assert_rows_equal(
        table.read().groupBy("value").count(), [("new", 149_600), ("old", 400)]
    )


def test_hourly_weather_is_not_broadcast(spark, sample_dir):
    assert "Broadcast" not in _plan(Club(spark, sample_dir)["fct_hourly_weather_usage"])


@pytest.mark.parametrize("name", ["fct_invoices", "fct_invoice_line_items"])
def test_string_key_joins_do_not_broadcast_members_or_invoices(spark, sample_dir, name):
    assert "Broadcast" not in _plan(Club(spark, sample_dir)[name])


def test_foreign_key_check_does_not_broadcast_parent_table(spark, sample_dir):
    club = Club(spark, sample_dir)
    line_items_df = club["invoice_line_items"]
    invoices_df = club["invoices"]
    assert "Broadcast" not in _plan(
        check_foreign_key(
            line_items_df, "line_item_id", ["invoice_id"], invoices_df, "invoice_id"
        )
    )


def test_key_profile_does_not_shuffle_unique_string_keys(spark, plans):
    df = spark.range(0, 50, 1, 2).selectExpr(
        "IF(id < 2, NULL, md5(string(id))) AS name"
    )
    assert compute_key_profile(df, ["name"], ["name"]) == (50, 49, 0, (2,))
    assert len(plans) == 1 and not _filter_plans(r"hashpartitioning\(name", plans)


@pytest.mark.parametrize(("distinct", "repeated"), [(50, 0), (47, 3)])
def test_key_profile_handles_hash_collisions(spark, monkeypatch, distinct, repeated):
    monkeypatch.setattr(F, "xxhash64", F.length)
    df = spark.range(50).selectExpr(f"string(id % {distinct}) AS name")
    assert compute_key_profile(df, ["name"])[:3] == (50, distinct, repeated)


@pytest.mark.parametrize(
    "name", ["fct_reservations", "fct_court_usage", "fct_reservation_events"]
)
def test_booking_ids_are_generated_after_final_shuffle(
    spark, awkward_dir, target_dir, plans, name
):
    club = Club(spark, awkward_dir)
    stored_df = publish(club, name, target_dir)
    (write_plan,) = _filter_plans("md5", plans)
    assert "Exchange" not in write_plan[: write_plan.rindex("md5")]
    assert_matches_table(stored_df.toArrow(), club[name].toArrow())


def test_only_mismatched_partitions_are_compared_row_by_row(spark, target_dir):
    march, april, may = (date(2023, month, 1) for month in (3, 4, 5))
    shared_rows = [(JUNE, 1, 1), (JUNE, 1, 1), (None, 2, 2), (may, 3, 3)]
    extra_rows = {
        "a": [(april, 4, None), (may, 3, 3)],
        "b": [(april, None, 4), (march, 5, 5), (march, 6, 6)],
    }
    tables = [
        StoredTable(spark, f"{target_dir}/{side}", partition_by=by_month("day"))
        for side in extra_rows
    ]
    for table, rows in zip(tables, extra_rows.values(), strict=True):
        table.replace(
            create_local_df(spark, shared_rows + rows, "day date, one int, other int")
        )
    counts_df = compare_partitioned(
        *(table.read(labelled=True) for table in tables), "month"
    )
    assert_rows_equal(counts_df, [(4, 2, 3)])
    assert (
        len(
            re.findall(
                r"PartitionFilters: \[\(isnull\(month#\d+\) OR NOT",
                _plan(counts_df.select("*")),
            )
        )
        == 2
    )


@pytest.mark.parametrize("group", [None, "site"])
def test_rewriting_clustered_table_avoids_shuffle(spark, target_dir, plans, group):
    rows = [(1, JUNE), (2, JUNE), (3, date(2023, 7, 9)), (4, None)]
    table = StoredTable(spark, target_dir, partition_by=by_month("day", group))
    stored_df = table.replace(create_local_df(spark, rows, "site int, day date"))
    original_partitions = table.partitions
    plans.clear()
    table.replace(stored_df.filter("site > 1"), is_clustered=True)
    assert plans and not _filter_plans("Exchange", plans)
    assert table.partitions == original_partitions
    assert_rows_equal(table.read(), rows[1:])


def test_booking_batch_is_ranked_once(spark, sources, plans):
    source_dir = sources(
        court_usage=[make_booking("09:00", "10:00"), make_booking("09:00", "11:00")]
    )
    assert_rows_equal(
        stream_daily_court_stats(spark, source_dir).select("booked_minutes"), [(60,)]
    )
    assert len(_filter_plans("row_number", plans)) == 1


def test_row_diff_is_computed_once(spark, target_dir, plans):
    schema = "site int, day date, value string"
    table = StoredTable(spark, target_dir, partition_by=by_month("day"))
    old_rows = [
        (1, JUNE, None),
        (2, JUNE, "old"),
        (3, JUNE, "gone"),
        (None, JUNE, "old"),
        (9, JUNE, "other"),
    ]
    new_rows = [
        (1, JUNE, None),
        (2, JUNE, None),
        (4, JUNE, "added"),
        (None, JUNE, "new"),
    ]
    stored_df = table.replace(create_local_df(spark, old_rows, schema)).filter(
        "NOT site <=> 9"
    )
    plans.clear()
    apply_row_diff(
        table, stored_df, create_local_df(spark, new_rows, schema), ["site", "day"]
    )
    assert len(_filter_plans("LocalTableScan", plans)) == 1
    assert_rows_equal(table.read(), [*new_rows, old_rows[-1]])


def test_dashboard_input_tables_are_written_without_shuffling_booking_ids(
    spark, sources, plans
):
    feed_df = replayed_dashboard_feed(
        spark, sources(court_usage=[make_booking("09:00", "10:00")])
    )
    assert_rows_equal(
        feed_df.agg(F.sum("bookings"), F.sum("booked_minutes")), [(1, 60)]
    )
    md5_plans = _filter_plans("md5", plans)
    assert md5_plans and not any(
        "Exchange" in plan[: plan.rindex("md5")] for plan in md5_plans
    )


def test_hex_ids_compress_to_just_over_half_their_length(spark, target_dir):
    StoredTable(spark, target_dir).replace(
        spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id)) AS name")
    )
    (file,) = list_data_files(target_dir)
    assert file.stat().st_size < 20 * pq.read_table(file).num_rows


def test_initial_history_load_sorts_only_tracked_columns_and_shuffles_once(
    spark, sources, target_dir, plans
):
    load_times = [None, *(datetime(2023, month, 1) for month in (1, 2, 3, 4))]
    member_rows = [
        make_member(1, loaded_at, woonplaats=city, postcode=str(i))
        for i, (loaded_at, city) in enumerate(zip(load_times, "abbab"))
    ]
    club = Club(spark, sources(club_members=member_rows * 2))
    history_df = extend_member_history(
        club, open_table(spark, target_dir, "snap_club_members")
    )
    expected = [
        ("0", *load_times[:2]),
        ("1", load_times[1], load_times[3]),
        ("3", *load_times[3:]),
        ("4", load_times[4], None),
    ]
    assert_rows_equal(
        history_df.select("post_code", "valid_from", "valid_to"), expected
    )
    (runs_plan,) = _filter_plans("AS run#", plans)
    assert runs_plan.count("Exchange hashpartitioning") == 1
    assert not _filter_plans(
        "post_code.*_near", _get_shuffled_columns(club["snap_club_members"])
    )


@pytest.mark.parametrize(
    ("more", "wanted"),
    [
        ([], (48, 48, 0)),
        (["7_1_2023-06-01_09:30:00"], (49, 48, 1)),
        ([None, None, "odd", "other"], (52, 51, 0)),
    ],
)
def test_adjacent_keys_are_shuffled_as_bitmaps_and_counted_exactly(
    spark, plans, more, wanted
):
    keys = [
        f"7_1_{JUNE}_{hour:02}:{minute}:00"
        for hour in range(24)
        for minute in ("00", "30")
    ]
    df = create_local_df(spark, zip(keys + more), "slot_key string")
    assert profile_published_table(df, "fct_court_usage") == (
        *wanted,
        (more.count(None),),
    )
    assert (_filter_plans("bit_or", plans) == plans) == (not more)


def test_unneeded_weather_columns_are_pruned_before_shuffle(spark, sources):
    conflicting_readings = [
        {"dew": 2.0, "windspeed": 1.0, "icon": "a"},
        {"dew": 1.0, "windspeed": 9.0, "icon": "b"},
    ]
    club = Club(
        spark,
        sources(
            weather_data=[
                make_weather_reading("2023-06-01T09:00:00", **values)
                for values in conflicting_readings
            ]
        ),
    )
    for name in ("fct_weather", "hourly_weather"):
        assert_rows_equal(club[name].select("wind_speed"), [(9.0,)])
        (shuffled_columns,) = _get_shuffled_columns(club[name])
        assert "icon" not in shuffled_columns


def test_hourly_usage_build_shuffles_each_materialized_input_once(
    spark, awkward_dir, target_dir, plans
):
    name = "fct_hourly_weather_usage"
    build = WarehouseBuild(Club(spark, awkward_dir), target_dir)
    build.store(["fct_court_usage", "fct_weather"])
    plans.clear()
    build.store([name])
    (write_plan,) = plans
    assert write_plan.count("Exchange") == 2 and "RLIKE" not in write_plan
    assert_matches_table(
        build.club[name].toArrow(), Club(spark, awkward_dir)[name].toArrow()
    )


def test_booking_ids_are_excluded_from_intermediate_table_and_member_join(
    spark, sources, target_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    source_dir = sources(
        court_usage=[make_booking("09:00", "10:00", clublidnummer=1.0)],
        club_members=[make_member(1)],
    )
    build = WarehouseBuild(Club(session, source_dir), target_dir)
    build.store(["bookings"])
    bridge_df = build.club["bridge_member_reservations"]
    assert "reservation_id" not in build.club["bookings"].columns
    assert (shuffled_columns := _get_shuffled_columns(bridge_df)) and not _filter_plans(
        "reservation_id", shuffled_columns
    )
    assert_rows_equal(
        bridge_df, [(hashlib.md5(b"7-1-2023-06-15-09:00:00").hexdigest(), 1)]
    )


def test_initial_fact_loads_parse_bookings_once(spark, sources, target_dir, plans):
    conflicting_bookings = [
        make_booking("09:00", "10:00"),
        make_booking("09:00", "11:00"),
    ]
    source_dir = sources(
        court_usage=conflicting_bookings,
        weather_data=[make_weather_reading("2023-06-15T09:00:00", temp=20.0)],
    )
    refresh_facts(spark, source_dir, target_dir)
    assert len(_filter_plans("begintijd", plans)) == 1
    for name in INCREMENTAL_LOADERS:
        assert_matches_table(
            open_table(spark, target_dir, name).read().toArrow(),
            Club(spark, source_dir)[name].toArrow(),
        )
