"""Test reports on one small club dataset against hand-calculated results. All people and amounts are fictional.

The calendar has 730 days, of which 189 fall in the winter breaks. On the other 541, of which 77 are Thursdays, each of
five courts is open for 900 minutes.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from slotflow.quality import deliveries
from slotflow.reports import (
    availability,
    bookings,
    finance,
    members,
    occupancy,
    weather,
)
from slotflow.warehouse.replay import replayed_dashboard_feed
from tests.builders import (
    make_booking,
    make_export_file,
    make_member,
    make_weather_reading,
)
from tests.comparison import assert_rows_equal

JANUARY = date(2023, 1, 1)
JUNE = date(2023, 6, 1)
THURSDAY = date(2023, 6, 15)
SATURDAY = date(2023, 6, 17)


def _make_sale(
    sale_number: int,
    product_id: str,
    amount: int | None,
    day: date = THURSDAY,
    member_id: str | None = None,
) -> dict:
    sale_fields = {
        "product_id": product_id,
        "total_amount": amount,
        "transaction_date": day,
    }
    return {"transaction_id": f"S{sale_number}", "member_id": member_id, **sale_fields}


@pytest.fixture(scope="module")
def club_dir(sources) -> str:
    return sources(
        court_usage=[
            make_booking("09:30", "11:00", clublidnummer=1.0),
            make_booking("10:00", "10:30", clublidnummer=9.0),
            make_booking("09:00", "10:00", banen="Baan 2", type="Training"),
            make_booking(
                "22:00",
                "00:00",
                str(SATURDAY),
                clublidnummer=1.0,
                loaded_at=datetime(2023, 6, 25),
            ),
            make_booking("noon", "13:00"),
        ],
        club_members=[
            make_member(
                1,
                geslacht="V",
                geboortedatum="31/12/1993",
                actieve_lidmaatschap_pen="Senior",
                clublid="ja",
            ),
            make_member(2, lid_sinds="31/02/2020"),
        ],
        weather_data=[
            make_weather_reading(
                "2023-06-15T08:00:00", temp=20.0, precip=0.0, windspeed=5.0
            ),
            make_weather_reading(
                "2023-06-15T09:00:00", temp=20.0, precip=2.5, windspeed=5.0
            ),
            make_weather_reading(
                "2023-06-15T10:00:00", temp=20.0, precip=2.0, windspeed=5.0
            ),
            make_weather_reading("2023-06-15T10:30:00", precip=9.0, precipprob=9999),
        ],
        products=[
            {"product_id": f"P{number}", "name": f"Ball {number}", "category": "Balls"}
            for number in range(4)
        ],
        sales_transactions=[
            _make_sale(0, "P0", 5, member_id="1"),
            _make_sale(1, "P1", 7, member_id="01"),
            _make_sale(2, "P1", -2, member_id="1"),
            _make_sale(3, "P2", 4),
            _make_sale(4, "P3", 9),
            _make_sale(5, "P9", None),
            _make_sale(6, "P0", 100, JANUARY),
        ],
        invoices=[
            {
                "invoice_id": "I1",
                "member_id": "1",
                "invoice_date": THURSDAY,
                "total_amount": 30,
            }
        ],
        invoice_line_items=[
            {
                "line_item_id": "L1",
                "invoice_id": "I1",
                "category": "Fee",
                "line_amount": 30,
            },
            {
                "line_item_id": "L2",
                "invoice_id": "I9",
                "category": "Fee",
                "line_amount": 99,
            },
        ],
        lessons=[
            {"lesson_id": status, "member_id": "1", "status": status}
            for status in ("Completed", "completed")
        ],
        tournament_matches=[
            {
                "match_id": "M1",
                "player1_member_id": "1",
                "player2_member_id": "1",
                "winner_member_id": "1",
            },
            {
                "match_id": "M2",
                "player1_member_id": "5",
                "player2_member_id": "1",
                "winner_member_id": "2",
            },
        ],
        export_files=[
            make_export_file(f"{n}.csv", "court_usage", "Banen\n", venue_id=n // 2)
            for n in range(3)
        ],
    )


def test_monthly_revenue(spark, club_dir):
    assert_rows_equal(
        finance.monthly_revenue(spark, club_dir),
        [
            ("invoice", "Fee", JUNE, 1, 30, 30),
            ("shop", "Balls", JANUARY, 1, 100, 100),
            ("shop", "Balls", JUNE, 5, 23, 123),
            ("shop", None, JUNE, 1, 0, 0),
        ],
    )


def test_top_products(spark, club_dir):
    expected = [
        (JUNE, 1, "P3", 1, 9),
        (JUNE, 2, "P0", 1, 5),
        (JUNE, 3, "P1", 2, 5),
        (JANUARY, 1, "P0", 1, 100),
    ]
    assert_rows_equal(
        finance.top_products(spark, club_dir).drop("product_category", "product_name"),
        expected,
    )


def test_member_activity(spark, club_dir):
    expected = [(1, 2, SATURDAY, 1, 2, 1, 30, 3), (2, 0, None, 0, 0, 0, 0, 0)]
    assert_rows_equal(members.member_activity_summary(spark, club_dir), expected)


def test_usage_by_member_segment(spark, club_dir):
    expected = [
        (JUNE, "V", 30, "Senior", 2, 1, 1, 90),
        (JUNE, None, None, None, 1, 0, 0, 30),
    ]
    assert_rows_equal(members.usage_by_member_segment(spark, club_dir), expected)


def test_rained_on_bookings(spark, club_dir):
    assert_rows_equal(
        weather.rained_on_bookings(spark, club_dir).drop("reservation_id"),
        [(7, THURSDAY, 90, 30, 2.5)],
    )


def test_weather_effect(spark, club_dir):
    assert_rows_equal(
        weather.weather_effect_on_usage(spark, club_dir),
        [
            (7, "ideal", 5, 0, 5, 0),
            (7, "heavy rain", 2, 1, 0, 100),
            (7, "light rain", 1, 0, 1, 0),
            (7, "unknown", 540 * 5 + 1, 0, 540 * 5 + 1, 0),
        ],
    )


def test_hourly_occupancy(spark, club_dir):
    expected = [
        (7, 4, 9, 30, 77 * 300 - 60, Decimal("0.13")),
        (7, 4, 10, 60, 77 * 300, Decimal("0.26")),
    ]
    assert_rows_equal(
        occupancy.hourly_occupancy_profile(spark, club_dir).filter(
            "booked_minutes > 0"
        ),
        expected,
    )


def test_minute_rollup(spark, club_dir):
    assert_rows_equal(
        occupancy.minute_utilization_rollup(spark, club_dir).filter(
            "booked_minutes > 0"
        ),
        [
            ("court_month", 7, 1, JUNE, 90, 30 * 900, Decimal("0.33")),
            ("court", 7, 1, None, 90, 541 * 900, Decimal("0.02")),
            ("venue", 7, None, None, 90, 541 * 4500 - 60, 0),
            ("all", None, None, None, 90, 541 * 4500 - 60, 0),
        ],
    )


def test_idle_court_spells(spark, club_dir):
    assert_rows_equal(
        availability.idle_court_spells(spark, club_dir).filter("court_number = 1"),
        [
            (7, 1, date(2022, 3, 20), date(2022, 12, 5), 261),
            (7, 1, date(2023, 3, 27), date(2023, 6, 14), 80),
            (7, 1, date(2023, 6, 16), date(2023, 12, 31), 199),
        ],
    )


def test_timeline_exclusions(spark, club_dir):
    excluded_df = bookings.timeline_exclusions(spark, club_dir).select(
        "start_time", "reason", "blocked_until"
    )
    assert_rows_equal(
        excluded_df,
        [
            ("10:00:00", "overlap", "11:00:00"),
            ("22:00:00", "end not after start", None),
        ],
    )


def test_dashboard_feed(spark, club_dir):
    feed_df = replayed_dashboard_feed(spark, club_dir)
    expected = [
        (7, THURSDAY, False, 2, 1, 1, 90, 4440, 4, 1),
        (7, SATURDAY, False, 1, 1, 1, 0, 4500, 0, 0),
    ]
    assert_rows_equal(feed_df.filter("bookings > 0"), expected)
    assert feed_df.count() == 730


def test_late_duplicate_and_quarantined_deliveries(spark, club_dir):
    expected_late_arrivals = [
        (7, days, 4, int(days < 8), 25 * (days < 8)) for days in (0, 1, 7, 30, 90)
    ]
    assert_rows_equal(
        deliveries.late_booking_arrivals(spark, club_dir), expected_late_arrivals
    )
    assert_rows_equal(
        deliveries.duplicate_deliveries(spark, club_dir),
        [("1.csv", "court_usage", "0.csv")],
    )
    assert_rows_equal(
        deliveries.quarantine_summary(spark, club_dir),
        [
            ("court_usage", "unreadable start time", JUNE, 1),
            ("club_members", "unreadable date in member_since", JUNE, 1),
            ("weather_data", "oversized number in precipitation_probability", JUNE, 1),
        ],
    )
