"""Test the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotflow import Club
from slotflow.operators import joins
from slotflow.operators.dedup import dedup_stable
from slotflow.operators.incremental import Watermarks
from slotflow.plans.graph import MODELS
from slotflow.sources.tables import StoredTable
from slotflow.warehouse.history import bookings_with_member_history
from tests.builders import make_booking, make_member


def _plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _get_executed_plan(df: DataFrame) -> str:
    summary_df = df.agg(*map(F.max, df.columns))
    summary_df.collect()
    return _plan(summary_df)


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that plans as it would for large tables: auto-broadcast disabled and a low skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.debug.maxToStringFields", "100")
    return session


@pytest.fixture(scope="module")
def lopsided(cluster) -> DataFrame:
    return cluster.range(0, 120_000, 1, 8).selectExpr(
        "xxhash64(id) AS fact", "IF(id % 3 = 0, 1, id) AS key"
    )


@pytest.fixture(scope="module")
def club(cluster, sample_dir) -> Club:
    return Club(cluster, sample_dir)


@pytest.mark.parametrize("name", MODELS)
def test_model_plan_has_no_python_udf_cross_join_broadcast_or_single_partition(
    club, name
):
    assert not re.findall(
        "Python|Cartesian|NestedLoop|Broadcast|SinglePartition", _plan(club[name])
    )


def test_daily_stats_shuffle_bookings_twice_without_joins(club):
    plan = _plan(club["fct_daily_court_stats"])
    assert len(re.findall(r"Exchange hashpartitioning\(.*reservation_date", plan)) == 2
    assert "Join" not in plan and "md5" not in plan


def test_partial_deduplication_runs_before_shuffle(club):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", _plan(club["bookings"])
    )


def test_booking_text_is_parsed_once(club):
    assert _plan(club["fct_daily_court_stats"]).count("RLIKE(startdatum") == 1


@pytest.mark.parametrize(
    ("name", "columns"),
    [("court_days", 1), ("booking_times", 5), ("fct_reservations", 13)],
)
def test_scan_prunes_unused_raw_columns(club, name, columns):
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", _plan(club[name]))
    assert len(scanned_columns.split(",")) == columns


def test_date_filter_is_pushed_down_to_parquet_scan(club):
    plan = _plan(club.dated_from("court_usage", date(2023, 5, 1))["booking_times"])
    assert "GreaterThanOrEqual(startdatum,2023-05-01)" in plan


@pytest.mark.parametrize(
    "join",
    [
        lambda fact_df, dimension_df: joins.join_dimension(
            fact_df, dimension_df, ["key"], ["value"]
        ),
        lambda fact_df, dimension_df: joins.semi_join(fact_df, dimension_df, ["key"]),
        lambda fact_df, dimension_df: joins.anti_join(fact_df, dimension_df, ["key"]),
    ],
)
def test_hot_join_key_triggers_skew_join(cluster, lopsided, join):
    dimension_df = dedup_stable(
        cluster.range(2000).selectExpr("id div 2 AS key", "id AS value"), ["key"]
    )
    assert "skew=true" in _get_executed_plan(join(lopsided, dimension_df))


def test_watermark_filter_uses_skew_join_before_deduplication(
    cluster, lopsided, target_dir
):
    dated_df = lopsided.withColumn("day", F.lit(date(2023, 6, 15)))
    table = StoredTable(cluster, target_dir)
    table.replace(dated_df.filter("key < 9"))
    incremental_df = Watermarks(table, "key", "day", lookback_days=1).newer(dated_df)
    assert "skew=true" in _get_executed_plan(
        dedup_stable(incremental_df, ["key", "fact"])
    )


def test_hot_member_id_triggers_skew_handling_in_both_member_joins(cluster, sources):
    bookings = [
        make_booking(
            "09:00", "10:00", venue_id=n, clublidnummer=1000.0 + n * (n % 3 > 0)
        )
        for n in range(40_000)
    ]
    roster = [
        make_member(1000, datetime(2023, month, 1), woonplaats=f"Place {month}")
        for month in (1, 9)
    ]
    source_dir = sources(court_usage=bookings, club_members=roster)
    assert "skew=true" in _get_executed_plan(
        Club(cluster, source_dir)["fct_reservation_events"]
    )
    assert (
        _get_executed_plan(bookings_with_member_history(cluster, source_dir)).count(
            "skew=true"
        )
        == 2
    )
