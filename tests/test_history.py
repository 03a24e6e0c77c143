"""Test incremental SCD Type 2 member history and lag/lead operations on skewed keys."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from slotflow import Club, read_table
from slotflow.operators.frames import create_local_df
from slotflow.operators.ordering import with_lead, with_lag
from slotflow.plans.graph import MODELS
from slotflow.sources.folders import Folder
from slotflow.sources.tables import StoredTable
from slotflow.warehouse.history import snapshot_current_roster, snapshot_members
from tests.builders import list_data_files, make_member
from tests.comparison import (
    assert_rows_equal,
    assert_matches_table,
    to_multiset,
    run_reference_query,
)

SPRING, SUMMER, AUTUMN = (datetime(2023, month, 1, 6) for month in (4, 7, 10))


def test_only_tracked_column_changes_create_new_version(
    spark, sources, target_dir, monkeypatch
):
    first_batch = [
        make_member(member_id, SPRING, woonplaats="Worpum", postcode="old")
        for member_id in (1, 2, 3, 4)
    ]
    second_batch = [
        make_member(1, SUMMER, woonplaats="Ruskeloo", postcode="old"),
        make_member(2, SUMMER, woonplaats="Worpum", postcode="new"),
        make_member(
            4, SUMMER, woonplaats="Worpum", postcode="new", opzegreden="Verhuisd"
        ),
        make_member(5, SUMMER),
    ]
    initial_rows = to_multiset(
        snapshot_members(spark, sources(club_members=first_batch), target_dir).select(
            "member_id", "valid_to"
        )
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "commit", lambda *_, **__: 1 / 0)
        snapshot_members(spark, sources(club_members=second_batch), target_dir)
    assert_rows_equal(
        read_table(spark, f"{target_dir}/snap_club_members").select(
            "member_id", "valid_to"
        ),
        initial_rows,
    )

    history_df = snapshot_members(spark, sources(club_members=second_batch), target_dir)
    assert_rows_equal(
        history_df.select("member_id", "post_code", "valid_from", "valid_to"),
        [
            (1, "old", SPRING, SUMMER),
            (1, "old", SUMMER, None),
            (2, "old", SPRING, None),
            (3, "old", SPRING, None),
            (4, "old", SPRING, SUMMER),
            (4, "new", SUMMER, None),
            (5, None, SUMMER, None),
        ],
    )


def test_incremental_runs_and_reruns_match_full_refresh(spark, awkward_dir, target_dir):
    for cutoff_date in (date(2021, 1, 1), date(2022, 7, 1), None, None):
        history_df = snapshot_members(
            spark, awkward_dir, target_dir, loaded_through=cutoff_date
        )
    assert_matches_table(
        history_df, run_reference_query(awkward_dir, "snapshot_members")
    )
    stored_df = read_table(spark, f"{target_dir}/snap_club_members")
    assert set(Club(spark, awkward_dir)["stg_club_members"].columns) < set(
        stored_df.columns
    )


def test_day_partitioned_lag_and_lead_match_window_functions(spark):
    rng = random.Random(3)
    rows = [
        (key, SPRING + timedelta(hours=hour), rng.choice([None, 1, 2]))
        for key, count in enumerate([1, 2, 10, 30, 200])
        for hour in rng.sample(range(240), count)
    ]
    events_df = create_local_df(spark, rows, "key int, at timestamp_ntz, value int")
    value = F.col("value")
    key_window = Window.partitionBy("key").orderBy("at")
    actual_df = with_lead(
        with_lag(events_df, "key", "at", value, "before"), "key", "at", value, "after"
    )
    assert to_multiset(actual_df) == to_multiset(
        events_df.select(
            "*", F.lag(value).over(key_window), F.lead(value).over(key_window)
        )
    )


def test_partial_and_late_loads_match_full_refresh(spark, sources, target_dir):
    first_batch = [
        make_member(1, SPRING, woonplaats="Worpum"),
        make_member(1, AUTUMN, woonplaats="Elst"),
        make_member(4, SUMMER),
    ]
    late_batch = [
        make_member(2, AUTUMN),
        make_member(3, SPRING),
        make_member(1, SUMMER, woonplaats="Elst"),
        make_member(4, SUMMER, postcode="1"),
    ]
    full_source_dir = sources(club_members=first_batch + late_batch)
    snapshot_members(spark, sources(club_members=first_batch), target_dir)
    assert_matches_table(
        snapshot_members(spark, full_source_dir, target_dir),
        run_reference_query(full_source_dir, "snapshot_members"),
    )


_ON_TIME_ROWS = [
    make_member(1, SPRING, woonplaats="A", postcode="1"),
    make_member(1, AUTUMN, woonplaats="A", postcode="3"),
]
_LATE_ROWS = [make_member(1, SUMMER, woonplaats="B", postcode="2")]
_EXPECTED_SPLIT_HISTORY = [
    ("A", "1", SPRING, SUMMER),
    ("B", "2", SUMMER, AUTUMN),
    ("A", "3", AUTUMN, None),
]


def test_late_load_splits_version_and_rerun_writes_nothing(spark, sources, target_dir):
    def run_snapshot(rows: list[dict]):
        history_df = snapshot_current_roster(
            spark, sources(club_members=rows), target_dir
        )
        return history_df.select("member_id", "city", "valid_from", "last_seen_at")

    absent_member_row = (2, None, SPRING, SPRING)
    assert_rows_equal(
        run_snapshot([*_ON_TIME_ROWS, make_member(2, SPRING)]),
        [(1, "A", SPRING, AUTUMN), absent_member_row],
    )
    split_versions = [
        (1, city, valid_from, valid_from)
        for city, _, valid_from, _ in _EXPECTED_SPLIT_HISTORY
    ]
    assert_rows_equal(run_snapshot(_LATE_ROWS), [*split_versions, absent_member_row])
    files_before_rerun = list_data_files(target_dir)
    assert_rows_equal(run_snapshot(_LATE_ROWS), [*split_versions, absent_member_row])
    assert list_data_files(target_dir) == files_before_rerun


@pytest.mark.parametrize(
    "stop",
    [
        (StoredTable, "commit", "sightings"),
        (StoredTable, "commit", "snap_club_members"),
        (Folder, "move_into", "target/snap_club_members"),
    ],
)
def test_interrupted_batch_is_applied_when_retried_after_another_batch(
    spark, sources, target_dir, stopping, stop
):
    snapshot_members(spark, sources(club_members=_ON_TIME_ROWS), target_dir)
    with stopping(*stop):
        snapshot_members(spark, sources(club_members=_LATE_ROWS), target_dir)
    before_retry_df = snapshot_members(
        spark, sources(club_members=[make_member(2, datetime(2023, 12, 1))]), target_dir
    )
    assert_rows_equal(
        before_retry_df.filter("valid_to IS NULL").select("member_id"), [(1,), (2,)]
    )
    history_df = snapshot_members(
        spark, sources(club_members=_LATE_ROWS), target_dir
    ).filter("member_id = 1")
    assert_rows_equal(
        history_df.select("city", "post_code", "valid_from", "valid_to"),
        _EXPECTED_SPLIT_HISTORY,
    )


def test_out_of_order_partial_batches_match_full_refresh(spark, sources, target_dir):
    rng, delivered_rows = random.Random(8), []

    def make_random_member(day: int) -> dict:
        attributes = {
            "woonplaats": rng.choice("AAAB"),
            "postcode": rng.choice(["1", "1", "2", None]),
        }
        return make_member(rng.randrange(30), SPRING + timedelta(day), **attributes)

    for days in ([0, 1, 2, 6], [7, 8, 9], [3, 4], [2, 5, 9], [-1]):
        batch = [make_random_member(day) for day in days for _ in range(40)]
        delivered_rows += batch
        history_df = snapshot_members(spark, sources(club_members=batch), target_dir)
        assert_matches_table(
            history_df,
            run_reference_query(
                sources(club_members=delivered_rows), "snapshot_members"
            ),
        )


def test_stages_only_new_loads_and_keeps_one_row_per_unchanged_member(
    spark, sources, target_dir, monkeypatch
):
    roster = [
        make_member(member_id, SPRING + timedelta(day))
        for day in range(20)
        for member_id in range(5)
    ]
    snapshot_members(spark, sources(club_members=roster[:-5]), target_dir)
    staging_model = MODELS["roster_loads"]
    staged_counts = []
    spy_model = staging_model._replace(
        build=lambda raw_df: staged_counts.append(raw_df.count())
        or staging_model.build(raw_df)
    )
    monkeypatch.setitem(MODELS, "roster_loads", spy_model)
    assert (
        snapshot_members(spark, sources(club_members=roster), target_dir).count() == 5
    )
    assert staged_counts == [5]
    load_ranges_df = read_table(
        spark, f"{target_dir}/_loads/snap_club_members/sightings"
    )
    assert_rows_equal(load_ranges_df.select("starts", "ends"), [(0, 20)] * 5)
