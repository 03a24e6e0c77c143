"""Test the court timeline with a hand-computed day, config overrides and property-based checks."""

import random
from collections import defaultdict
from datetime import date, time
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotflow import Club, ClubConfig
from slotflow.config import SECONDS_PER_DAY, OpeningHours
from slotflow.operators import timeline
from slotflow.operators.frames import create_local_df
from tests.awkward import generate_edge_case_tables
from tests.builders import make_booking
from tests.comparison import assert_rows_equal, to_multiset

DAY = date(2023, 6, 15)
ONE_DAY_SETTINGS = {"start_date": DAY, "as_of": DAY, "court_numbers": (1, 2)}


@pytest.fixture(scope="module")
def one_day(sources) -> str:
    return sources(
        court_usage=[
            make_booking("07:00", "08:30"),
            make_booking("09:00", "10:00"),
            make_booking("2023-06-15 09:00:00", "2023-06-15 10:00:00"),
            make_booking("09:30", "11:00"),
            make_booking("10:00", "10:30"),
            make_booking("11:00", "12:00", type="Training"),
            make_booking("12:00", "13:30"),
            make_booking("22:00", "00:00"),
        ]
    )


def test_builds_expected_slots_for_single_court_day(spark, one_day):
    slots_df = Club(spark, one_day, ClubConfig(**ONE_DAY_SETTINGS))[
        "fct_court_usage"
    ].filter("court_number = 1")
    assert_rows_equal(
        slots_df.select(
            "start_time",
            "end_time",
            "reservation_type",
            "event_description",
            "duration_in_mins",
        ),
        [
            ("00:00:00", "08:00:00", "Gesloten", "Club niet open", 480),
            ("08:00:00", "09:00:00", "Beschikbaar", "Club niet open", 60),
            ("09:00:00", "10:00:00", "Gereserveerd", None, 60),
            ("10:00:00", "11:00:00", "Beschikbaar", "Niet geboekt", 60),
            ("11:00:00", "12:00:00", "Training", None, 60),
            ("12:00:00", "13:30:00", "Gereserveerd", None, 90),
            ("13:30:00", "23:00:00", "Beschikbaar", "Club niet open", 570),
            ("23:00:00", "00:00:00", "Gesloten", "Club niet open", 60),
        ],
    )


@pytest.mark.parametrize(
    ("changes", "rows"),
    [
        ({}, [(1, 2, 3, 150, 840, Decimal("40.00")), (2, 0, 1, 0, 900, 0)]),
        (
            {"booked_types": ("Gereserveerd", "Training")},
            [(1, 3, 3, 210, 900, 50), (2, 0, 1, 0, 900, 0)],
        ),
        (
            {"opening_time": time(0), "closing_time": time(0)},
            [(1, 3, 4, 240, 1380, Decimal("42.86")), (2, 0, 1, 0, 1440, 0)],
        ),
        ({"winter_breaks": ((DAY, DAY),)}, []),
    ],
)
def test_daily_stats_respect_config_overrides(spark, one_day, changes, rows):
    stats_df = Club(spark, one_day, ClubConfig(**ONE_DAY_SETTINGS, **changes))[
        "fct_daily_court_stats"
    ]
    assert_rows_equal(
        stats_df.drop(
            "daily_court_key", "venue_id", "reservation_date", "total_playable_slots"
        ),
        rows,
    )


def test_opening_time_must_precede_closing_time():
    with pytest.raises(ValueError, match="not before"):
        ClubConfig(opening_time=time(23), closing_time=time(8))


def test_date_spine_contains_only_start_date_when_end_precedes_start(spark):
    assert_rows_equal(
        timeline.build_date_spine(spark, DAY, date(2020, 1, 1), "day"), [(DAY,)]
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 12), st.integers(0, 12), max_size=8),
        min_size=25,
        max_size=25,
    ),
    st.sampled_from([OpeningHours(2, 10), OpeningHours(0, SECONDS_PER_DAY)]),
)
def test_slots_cover_each_day_without_gaps_or_overlaps(spark, days, hours):
    rows = [
        (day, *interval)
        for day, intervals in enumerate(days)
        for interval in intervals.items()
    ]
    intervals_df = create_local_df(spark, rows, "id bigint, starts int, ends int")
    slots_by_day = defaultdict(list)
    for slot in (
        timeline.build_day_slots(intervals_df, spark.range(len(days)), ["id"], hours)
        .orderBy("starts")
        .collect()
    ):
        slots_by_day[slot.id].append(slot)
    for day, bookings in enumerate(days):
        slots = slots_by_day[day]
        assert [0, *(slot.ends for slot in slots)] == [
            *(slot.starts for slot in slots),
            SECONDS_PER_DAY,
        ]
        assert all(slot.starts < slot.ends for slot in slots)
        valid_bookings = [
            (start, end)
            for start, end in bookings.items()
            if hours.opens <= start < end <= hours.closes
        ]
        non_overlapping = [
            (start, end)
            for start, end in valid_bookings
            if not any(s < start < e for s, e in valid_bookings)
        ]
        assert [
            (slot.starts, slot.ends) for slot in slots if slot.kind == timeline.BOOKING
        ] == sorted(non_overlapping)


def test_greedy_overlap_removal_keeps_alternate_intervals_in_full_day_chain(spark):
    chain_df = spark.range(SECONDS_PER_DAY).selectExpr(
        "1 AS day", "int(id) AS starts", "int(id + 2) AS ends"
    )
    assert_rows_equal(
        timeline.drop_overlaps_greedy(chain_df, ["day"]),
        [(1, s, s + 2) for s in range(0, SECONDS_PER_DAY, 2)],
    )
    assert_rows_equal(timeline.drop_overlaps(chain_df, ["day"]), [(1, 0, 2)])


@pytest.mark.parametrize(
    "table",
    [
        "fct_reservations",
        "fct_court_usage",
        "fct_weather",
        "dim_members",
        "dim_products",
    ],
)
def test_output_is_invariant_to_row_order_and_duplicates(
    spark, sources, awkward_dir, table
):
    rng = random.Random(5)
    shuffled_dir = sources(
        **{
            name: rng.sample(rows * 2, 2 * len(rows))
            for name, rows in generate_edge_case_tables().items()
        }
    )
    assert to_multiset(Club(spark, shuffled_dir)[table]) == to_multiset(
        Club(spark, awkward_dir)[table]
    )
