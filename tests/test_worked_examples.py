"""Test each job on a few rows against hand-calculated results. All people and amounts are fictional."""

from datetime import date, datetime
from decimal import Decimal

from slotflow import Club
from slotflow.reports import (
    bookings,
    coaching,
    competition,
    finance,
    members,
    occupancy,
)
from tests.builders import make_booking, make_export_file, make_member
from tests.comparison import assert_rows_equal

ROSTER = [make_member(7, woonplaats="Worpum")]
TOURNAMENT_ROWS = [
    {"tournament_id": "T1", "name": "Open", "season_year": 2023, "max_participants": 3}
]
PRODUCT_ROWS = [
    {"product_id": "P1", "name": "Racket", "unit_price": 99, "stock_quantity": 1}
]


def _make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _make_csv_export(source: str, *lines: str) -> list[dict]:
    return [make_export_file("dump.csv", source, "\n".join(lines))]


def _december_date(day: int) -> date:
    return date(2023, 12, day)


def test_lesson_facts(spark, sources):
    lessons = _make_rows(
        "lesson_id member_id coach_id court_id lesson_date start_time status",
        ("L1", "7", "C1", "COURT-10", date(2023, 6, 18), "09:30:00", "Cancelled"),
        ("L2", "007", "C2", "COURT-X", date(2023, 6, 19), None, "cancelled"),
        ("L3", None, None, None, None, None, None),
    )
    coaches = [{"coach_id": "C1", "first_name": "Ada", "last_name": "Net"}]
    facts_df = Club(
        spark, sources(lessons=lessons, coaches=coaches, club_members=ROSTER)
    )["fct_lessons"]
    columns = "lesson_id start_hour day_of_week day_of_week_name is_weekend is_cancelled court_number coach_name city"
    assert_rows_equal(
        facts_df.select(columns.split()),
        [
            ("L1", 9, 0, "Sun", True, True, 0, "Ada Net", "Worpum"),
            ("L2", None, 1, "Mon", False, False, None, None, None),
            ("L3", *[None] * 8),
        ],
    )


def test_tournament_entries_matches_standings_and_participation(spark, sources):
    header = "entry_id,tournament_id,member_id,draw_rank,entry_fee_paid,final_placement"
    records = [*["E1,T1,7,1,10.50,Champion"] * 2, "E2,T1,8,10000,,", "E3,T9,07,2,5,x"]
    entries = _make_csv_export("tournament_entries", header, *records)
    matches = _make_rows(
        "match_id tournament_id player1_member_id player2_member_id winner_member_id score round_name duration_minutes",
        ("M1", "T1", "8", "9", "8", "6-2, 4-6, 7-5", "Semi", 90),
        ("M2", "T1", "10", "8", "8", "w.o.", "final", -5),
        ("M3", "T1", "8", "7", "7", "", "Final", 60),
        ("M4", "T1", "7", None, None, None, None, None),
        ("M5", "T9", "7", "8", "7", "6-0", "Final", 30),
    )
    source_dir = sources(
        export_files=entries,
        tournament_matches=matches,
        tournaments=TOURNAMENT_ROWS,
        club_members=ROSTER,
    )
    club = Club(spark, source_dir)
    assert_rows_equal(
        club["fct_tournament_entries"].select(
            "entry_id", "tournament_name", "seed", "is_champion", "city"
        ),
        [
            *[("E1", "Open", 1, True, "Worpum")] * 2,
            ("E2", "Open", None, None, None),
            ("E3", None, 2, False, None),
        ],
    )
    assert_rows_equal(
        club["fct_matches"].select("match_id", "winner_is_player1", "sets_played"),
        [
            ("M1", True, 3),
            ("M2", False, 1),
            ("M3", False, 1),
            ("M4", None, None),
            ("M5", True, 1),
        ],
    )
    assert_rows_equal(
        competition.season_standings(spark, source_dir).drop(
            "season_year", "tournament_category"
        ),
        [("7", 1, 1, 1, 1), ("8", 3, 2, 0, 2), ("9", 1, 0, 0, 3), ("10", 1, 0, 0, 3)],
    )
    participation_df = competition.tournament_participation(spark, source_dir)
    assert_rows_equal(
        participation_df, [("T1", "Open", 2023, 3, 2, Decimal("66.67"), 21, 4, 150, 2)]
    )


def test_invoices_line_items_and_receivables_ageing(spark, sources):
    invoices = _make_rows(
        "invoice_id member_id invoice_date due_date paid_date status total_amount",
        ("I1", "7", date(2023, 11, 1), date(2023, 11, 30), None, "paid", 10),
        (
            "I2",
            "GHOST-7",
            date(2023, 11, 30),
            date(2023, 10, 31),
            _december_date(31),
            "Overdue",
            5,
        ),
        ("I3", None, _december_date(5), None, _december_date(3), "Paid", 1),
        ("I4", None, _december_date(31), None, None, None, None),
        ("I5", None, _december_date(1), None, None, "Paid", 1),
    )
    line_items = _make_rows(
        "line_item_id invoice_id quantity line_amount",
        ("L1", "I2", 2, -3),
        ("L2", "i2", 10**6, 4),
    )
    source_dir = sources(
        invoices=invoices, invoice_line_items=line_items, club_members=ROSTER
    )
    club = Club(spark, source_dir)
    assert_rows_equal(
        club["fct_invoices"].select(
            "invoice_id", "city", "days_to_pay", "is_paid", "is_overdue"
        ),
        [
            ("I1", "Worpum", None, False, False),
            ("I2", None, 31, False, True),
            ("I3", None, -2, True, False),
            ("I4", None, None, None, None),
            ("I5", None, None, True, False),
        ],
    )
    assert_rows_equal(
        club["fct_invoice_line_items"].select(
            "line_item_id", "invoice_date", "member_id", "quantity", "line_amount"
        ),
        [("L1", date(2023, 11, 30), "GHOST-7", 2, -3), ("L2", None, None, None, 4)],
    )
    assert_rows_equal(
        finance.receivables_ageing(spark, source_dir),
        [
            (date(2023, 11, 30), "not due", 1, 10),
            (date(2023, 11, 30), "1-30", 1, 5),
            (_december_date(31), "31-60", 1, 10),
            (_december_date(31), "no due date", 1, 0),
        ],
    )


def test_sales_use_transaction_unit_price(spark, sources):
    sales = _make_rows(
        "transaction_id member_id product_id quantity unit_price total_amount",
        ("S1", "7", "P1", -3, Decimal("0.35"), -1),
        ("S2", "007", "P9", 10**6, 1, None),
    )
    source_dir = sources(
        sales_transactions=sales, products=PRODUCT_ROWS, club_members=ROSTER
    )
    facts_df = Club(spark, source_dir)["fct_sales_transactions"]
    assert_rows_equal(
        facts_df.select(
            "transaction_id", "city", "product_name", "gross_amount", "net_amount"
        ),
        [
            ("S1", "Worpum", "Racket", Decimal("-1.05"), -1),
            ("S2", None, None, None, None),
        ],
    )


def test_rental_facts_and_rentals_out_per_day(spark, sources):
    header = "rental_id,product_id,rental_date,return_date,rental_fee,late_fee"
    records = [
        "R1,P1,2023-12-28,2023-12-30,4.25,1.50",
        "R2,P1,2023-12-30,,4,",
        "R3,P9,2023-12-31,2023-12-29,,",
    ]
    rentals = _make_csv_export(
        "equipment_rentals", header, *records, "R4,P9,2023-12-31,,,"
    )
    source_dir = sources(export_files=rentals, products=PRODUCT_ROWS)
    facts_df = Club(spark, source_dir)["fct_equipment_rentals"]
    assert_rows_equal(
        facts_df.select(
            "rental_id", "product_name", "rental_duration_days", "total_fee"
        ),
        [
            ("R1", "Racket", 2, 5.75),
            ("R2", "Racket", None, None),
            ("R3", None, -2, None),
            ("R4", None, None, None),
        ],
    )
    racket_rows = [
        ("P1", _december_date(day), 1 + (day == 30), day == 30)
        for day in (28, 29, 30, 31)
    ]
    assert_rows_equal(
        finance.rentals_out_per_day(spark, source_dir),
        [*racket_rows, ("P9", _december_date(31), 1, None)],
    )


def test_booking_conflicts_and_peak_courts_in_use(spark, sources):
    overlapping_times = [
        ("09:00", "10:00"),
        ("09:30", "11:00"),
        ("10:00", "10:20"),
        ("09:10", None),
    ]
    court_1_rows = [make_booking(*times) for times in overlapping_times]
    court_2_rows = [
        make_booking(*times, banen="Baan 2")
        for times in (("08:00", "09:15"), ("09:45", "12:00"))
    ]
    source_dir = sources(
        court_usage=[
            *court_1_rows,
            *court_2_rows,
            make_booking("10:00", "11:00", banen="Baan 3"),
        ]
    )
    conflicts_df = bookings.booking_conflicts(spark, source_dir)
    assert_rows_equal(
        conflicts_df.select("court_number", "overlap_minutes"), [(1, 30), (1, 20)]
    )
    assert_rows_equal(
        occupancy.peak_courts_in_use(spark, source_dir),
        [(7, date(2023, 6, 15), 2, "09:00:00", 15 + 75)],
    )


def test_coach_day_timeline(spark, sources):
    lessons = _make_rows(
        "start_time duration_minutes status",
        *(
            ("21:00:30", 60, None),
            ("21:45:00", 30, "cancelled"),
            ("22:15:00", 15, None),
            ("23:30:00", 90, None),
        ),
        *(("08:00:00", 60, "Cancelled"), ("09:00:00", 0, "Booked")),
    )
    source_dir = sources(
        lessons=[
            lesson | {"coach_id": "C1", "lesson_date": _december_date(1)}
            for lesson in lessons
        ]
    )
    assert_rows_equal(
        coaching.coach_day_timeline(spark, source_dir),
        [("C1", _december_date(1), 4, 180, 120, 15, 60)],
    )


def test_cohort_retention_counts_distinct_members(spark, sources):
    roster = [
        make_member(member_id, lid_sinds="20/10/2023") for member_id in (1, 2, 3)
    ] + [make_member(4, lid_sinds="1/1/2021")]
    member_bookings = [
        (1, "2023-09-30"),
        (1, "2023-10-01"),
        (1, "2023-10-02"),
        (2, "2023-10-31"),
    ]
    member_bookings += [(3, "2023-12-01"), (4, "2023-11-01")]
    court_usage = [
        make_booking("09:00", "10:00", day, clublidnummer=member_id)
        for member_id, day in member_bookings
    ]
    retention_df = members.member_cohort_retention(
        spark, sources(club_members=roster, court_usage=court_usage)
    )
    expected = [(0, 3, 2, Decimal("66.67")), (1, 3, 0, 0), (2, 3, 1, Decimal("33.33"))]
    assert_rows_equal(retention_df.drop("cohort_month"), expected)


def test_membership_movements_roll_forward_monthly(spark, sources):
    snapshots = [
        (1, 9, 1, "A", None),
        (1, 10, 2, "X", None),
        (1, 10, 31, None, None),
        (1, 12, 1, None, None),
    ]
    snapshots += [
        (2, 10, 1, "A", None),
        (2, 11, 1, "A", "Verhuisd"),
        (2, 12, 1, "A", None),
    ]
    roster = [
        make_member(
            member_id,
            datetime(2023, month, day),
            actieve_lidmaatschap_pen=tier,
            opzegreden=reason,
        )
        | {"woonplaats": f"Place {month}"}
        for member_id, month, day, tier, reason in snapshots
    ]
    assert_rows_equal(
        members.membership_movements(spark, sources(club_members=roster)),
        [
            (date(2023, 9, 1), "A", 0, 1, 0, 0, 0, 0, 1),
            (date(2023, 10, 1), "A", 1, 1, 0, 0, 1, 0, 1),
            (date(2023, 10, 1), None, 0, 0, 0, 1, 0, 0, 1),
            (date(2023, 11, 1), "A", 1, 0, 0, 0, 0, 1, 0),
            (date(2023, 11, 1), None, 1, 0, 0, 0, 0, 0, 1),
            (_december_date(1), "A", 0, 0, 1, 0, 0, 0, 1),
            (_december_date(1), None, 1, 0, 0, 0, 0, 0, 1),
        ],
    )
