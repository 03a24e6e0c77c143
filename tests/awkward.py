"""A small synthetic club dataset in which nearly every value is an edge case. Malformed text is intentional.

Values are sampled from short lists to produce duplicate keys, adjacent intervals and ties in sort order.
"""

import json
import math
import random
from datetime import date, datetime
from decimal import Decimal

from tests.builders import make_booking, make_export_file, make_weather_reading

LOAD_TIMESTAMPS = [
    datetime(2022, 1, 1, 6),
    datetime(2022, 7, 1, 6),
    datetime(2022, 7, 1, 7),
    datetime(2022, 7, 1, 8, 0, 0, 500000),
    datetime(2022, 10, 1, 6),
    datetime(2023, 3, 26, 2, 30),
    datetime(2023, 6, 15, 23, 59, 59, 999999),
    datetime(2023, 6, 16),
    datetime(2023, 8, 15, 12),
    datetime(2024, 2, 1, 0, 0, 0, 250000),
]
DATE_STRINGS = [
    "2021-12-31",
    "2022-03-19",
    "2022-03-20",
    "2022-07-01",
    "2023-03-26",
    "2023-06-15",
    "2023-08-20",
    "2023-10-29",
]
DATES = [
    None,
    date(2023, 12, 31),
    date(2024, 1, 5),
    date(2023, 6, 30),
    *map(date.fromisoformat, DATE_STRINGS),
]
CLOCK_TIMES = [
    "00:00",
    "02:30",
    "7:59:59",
    "8:00",
    "09:00",
    "09:00:20",
    "09:00:40",
    "09:30",
    "10:00",
    "11:00",
    "23:00",
]
TIMES = [*CLOCK_TIMES, *CLOCK_TIMES, "2020-02-29 09:00:00", "23:00:01", None]
INVALID_TIMES = [
    "",
    "24:00",
    "9:60",
    " 9:00",
    "9:00\n",
    "2023-02-30 09:00:00",
    "2023-06-15T09:00:00",
    "٩:٠٠",
]
TWELVE_HOUR_TIMES = [
    "12:30:00 am",
    "12:15:00pm",
    "09:05:00 am",
    "2:00:00 pm",
    "2:00:00 PM",
    "0:10:00 am",
]
MEMBER_ID_STRINGS = [
    None,
    "",
    "1",
    "2",
    "3",
    "4",
    "5",
    "6",
    "7",
    "007",
    " 7",
    "GHOST-7",
    "-3",
]
MONEY_AMOUNTS = [
    None,
    Decimal("0.00"),
    Decimal("-5.25"),
    Decimal("5.25"),
    Decimal("9999.99"),
]
COUNTS = [None, -1, 0, 1, 2, 999_999, 1_000_000, -(2**63), 2**63 - 1]
MEASUREMENTS = [
    None,
    math.nan,
    math.inf,
    0.0,
    0.0,
    0.1,
    2.0,
    2.1,
    10.0,
    20.0,
    35.0,
    35.1,
]
NAMES = [
    None,
    None,
    None,
    "",
    "  ",
    "Ann",
    " ANN ",
    "ann\n",
    "Bo  Ek",
    "bo\tek",
    "Éa",
    "Zed",
    "\U0001f3be",
    "ｚ",
]
DAY_FIRST_DATES = [
    None,
    "",
    "1/2/2022",
    "01/02/2022",
    "31/12/2023",
    "29/02/2023",
    "1/1/2031",
    "2020-01-01",
    "5/6/1971",
]
PLACE_NAMES = [
    None,
    "",
    "IJVERLAAR NB",
    "'S-HAVERDONK",
    "MURKEL A/D VLUN",
    "GORPEN (OOST)",
    "ÉLDER",
    "de warrel",
    " UT",
]
PRODUCT_IDS = [None, "P1", "P2", "P3", "P4", "P5", "P6", "p1"]
_BASE_MANIFEST = {"sender": {"system": "desk"}, "channel": "sftp"}
MANIFESTS = [
    None,
    "",
    "[]",
    "7",
    '{"sender": {"system": "desk"}, "chan',
    json.dumps(_BASE_MANIFEST) + " x",
    json.dumps(_BASE_MANIFEST) + "]",
    json.dumps(_BASE_MANIFEST).replace('"', "'"),
    json.dumps(json.dumps(json.dumps(_BASE_MANIFEST))),
    json.dumps(json.dumps(_BASE_MANIFEST, indent=1)),
    json.dumps({**_BASE_MANIFEST, "sender": json.dumps({"system": "desk"})}),
    json.dumps({**_BASE_MANIFEST, "sender": [{"system": "desk"}]}),
    json.dumps({**_BASE_MANIFEST, "sender": {"system": None}}),
    json.dumps({**_BASE_MANIFEST, "sender": {"System": "desk"}}),
    json.dumps({**_BASE_MANIFEST, "sender": {"system": ""}}),
    json.dumps({**_BASE_MANIFEST, "sender": {"system": {}}, "readers": "[1, 2, 3, 4]"}),
    json.dumps({**_BASE_MANIFEST, "channel": ["sftp"]}),
    json.dumps({**_BASE_MANIFEST, "readers": [1, None, [], {}]}),
    json.dumps({**_BASE_MANIFEST, "readers": None, "note": None}),
    json.dumps(_BASE_MANIFEST)[:-1] + ', "a": 1, "a": 2}',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(
        num_rows: int, id_column: str | None = None, **choices: list
    ) -> list[dict]:
        choices = {"loaded_at": LOAD_TIMESTAMPS, **choices}
        rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(num_rows)
        ]
        return (
            [{id_column: f"X{n}", **row} for n, row in enumerate(rows)]
            if id_column
            else rows + rows[:3]
        )

    def make_csv_export(source: str, rows: list[dict]) -> dict:
        columns = [*(name for name in rows[0] if name != "loaded_at"), "loaded_at"]
        lines = [
            ",".join("" if row[name] is None else f'"{row[name]}"' for name in columns)
            for row in rows
        ]
        return make_export_file(
            f"{source}.csv", source, "\r\n".join([",".join(columns), *lines])
        )

    bookings = generate_rows(
        700,
        venue_id=[1, 1, 2],
        startdatum=[*DATE_STRINGS, "2023-12-31", "2024-01-01"],
        begintijd=TIMES,
        eindtijd=TIMES,
        uren=[None, math.nan, 1.0, 1.5],
        banen=["Baan 1", "Baan 1", "Baan 1", "Baan 12", "Baan 5", "Baan 10", "Baan 6"],
        inschrijver_persoon1=NAMES,
        persoon3=[None] * 200 + NAMES,
        type=[
            *["Gereserveerd"] * 6,
            None,
            "gereserveerd",
            "Training",
            "Gesloten",
            "Beschikbaar",
        ],
        beschrijving=[*NAMES, "a\xa0b", "a\x0b\x0c\r\nb", "Long " * 1000],
        clublidnummer=[
            None,
            math.nan,
            math.inf,
            1e19,
            1.0,
            1.0,
            1.5,
            -2.5,
            3.0,
            4.0,
            5.0,
            6.0,
            6.5,
            99.0,
        ],
        reserveringsdatum=[
            None,
            "-",
            "2023-03-26 02:30",
            "2022-01-01 10:00",
            "2023-02-30 10:00",
            "2023-12-01 09:59",
        ],
    )
    bookings += [
        make_booking(text, "10:00", venue_id=3)
        for text in INVALID_TIMES + TWELVE_HOUR_TIMES
    ]
    bookings += [make_booking("09:00", text, venue_id=3) for text in INVALID_TIMES]
    bookings += [
        make_booking("09:00", "10:00", day, venue_id=3)
        for day in ["", "2023-02-30", "2023-6-15", "0000-01-01"]
    ]
    bookings += [
        make_booking("09:00", "10:00", venue_id=3, banen=court)
        for court in ["", "Minibaan", "Baan 1 ", "Baan ٣"]
    ]
    bookings += [
        make_booking(
            "09:00", "10:00", "2022-05-01", venue_id=4, loaded_at=LOAD_TIMESTAMPS[-1]
        )
    ]
    bookings += [
        make_booking("08:00", "23:00", "2023-06-01", venue_id=5, type="Gesloten")
    ]
    lookback_boundary_dates = ["2023-05-16", "2023-05-17"]
    bookings += [
        make_booking("09:00", "10:00", day, venue_id=5, loaded_at=LOAD_TIMESTAMPS[-2])
        for day in lookback_boundary_dates
    ]

    reading_times = ["00:00", "02:00", "08:00", "09:00", "09:30", "10:30", "23:00"]
    timestamps = [f"{day}T{time}:00" for day in DATE_STRINGS for time in reading_times]
    weather = generate_rows(
        200,
        venue_id=[1, 1, 9],
        datetime=[
            *timestamps,
            "",
            "2023-06-15 09:00:00",
            "2023-06-15T24:00:00",
            "2023-06-15T09:00",
            "2022-06-30T23:00:00",
        ],
        temp=MEASUREMENTS,
        precip=MEASUREMENTS,
        windspeed=MEASUREMENTS,
        precipprob=COUNTS,
        uvindex=[None, math.nan, 0.5, -0.5, 99.4, 99.5],
        conditions=NAMES,
    )
    dst_edge_cases = [
        "2023-10-29T02:00:00",
        "2023-10-22T02:00:00",
        "2021-10-31T02:00:00",
        "2021-10-31T02:30:00",
    ]
    weather += [
        make_weather_reading(timestamp)
        for timestamp in dst_edge_cases * 2 + ["2022-10-30T02:00:00"] * 3
    ]

    activity_choices = {
        "court_id": [None, "", "COURT-3", "COURT-10", "COURT-X"],
        "start_time": [
            None,
            "09:00:00",
            "09:00:30",
            "09:30:00",
            "10:00:00",
            "23:30:00",
            "24:00:00",
            "9:00",
        ],
        "duration_minutes": [*COUNTS, 30, 30, 60, 60],
    }
    tournament_ids = [None, "T1", "T1", "T2", "T3", "T9"]
    return {
        "court_usage": bookings,
        "weather_data": weather,
        "club_members": generate_rows(
            150,
            clublidnummer=[-3, *[1] * 8, *range(2, 40)],
            geboortedatum=DAY_FIRST_DATES,
            lid_sinds=[*DAY_FIRST_DATES, *["15/3/2022", "1/6/2023"] * 20],
            actieve_lidmaatschap_pen_datum=DAY_FIRST_DATES,
            postcode=[
                None,
                "  ",
                "1234",
                "1234 ab",
                "1234 AB\n",
                *["1234AB", "1234 AB"] * 4,
            ],
            woonplaats=PLACE_NAMES,
            land=[None, "NEDERLAND", "Nederland", "België"],
            rollen=[
                None,
                "Captain",
                "Captain^Sleutelhouder",
                "Bar^Captain^ Sleutelhouder",
                "captain",
            ],
            clublid=[None, " JA ", "nee", "ja\t", "yes"],
            geslacht=[None, "m", "M", "V", "X"],
            actieve_lidmaatschap_pen=[None, "Junior", "Senior", "senior"],
            opzegreden=[None, None, "Verhuisd"],
            extra_informatie=[None, 1.5],
            dienstenpunten_dit_seizoen=COUNTS,
            tennis_speelsterkte_enkel=[None, math.nan, 6.5, 9.49, 9.5, -0.5],
            tennis_rating_enkel=[
                None,
                "",
                "7,5",
                "7.5",
                " 7.5 ",
                "1e1",
                "7d",
                ".5",
                "-",
            ],
        ),
        "coaches": generate_rows(
            12,
            coach_id=["C1", "C2", "c1"],
            first_name=NAMES,
            last_name=NAMES,
            hire_date=DATES[:3],
        ),
        "tournaments": generate_rows(
            12,
            tournament_id=["T1", "T2", "T3", "T4"],
            name=NAMES,
            start_date=DATES[:4],
            end_date=DATES[:4],
            category=[None, "Singles"],
            max_participants=COUNTS,
            season_year=[2022, 2023, 2023, 2023, 10_000],
        ),
        "products": generate_rows(
            14,
            product_id=PRODUCT_IDS[1:-1],
            name=NAMES,
            category=[None, "Services", "Balls", "Balls", "Balls"],
            is_rentable=[None, True, False],
            stock_quantity=COUNTS,
        ),
        "lessons": generate_rows(
            400,
            "lesson_id",
            member_id=MEMBER_ID_STRINGS,
            coach_id=[None, *["C1"] * 9, "C2", "C3", "C4", "C5", "C6"],
            lesson_date=DATES[:5],
            lesson_type=[None, "Group", "Private"],
            status=[
                None,
                "Completed",
                "Completed",
                "No-show",
                "Cancelled",
                "cancelled",
            ],
            created_at=[None, *LOAD_TIMESTAMPS],
            **activity_choices,
        ),
        "tournament_matches": generate_rows(
            400,
            "match_id",
            tournament_id=tournament_ids,
            player1_member_id=MEMBER_ID_STRINGS,
            player2_member_id=MEMBER_ID_STRINGS,
            winner_member_id=MEMBER_ID_STRINGS,
            match_date=DATES,
            score=[None, "", "w.o.", "6-2, 4-6, 7-5", ",,"],
            round_name=[None, "Final", "final"],
            **activity_choices,
        ),
        "invoices": generate_rows(
            60,
            "invoice_id",
            member_id=MEMBER_ID_STRINGS,
            invoice_date=DATES,
            due_date=DATES,
            paid_date=[*DATES, None, None],
            total_amount=MONEY_AMOUNTS,
            status=[None, "Paid", "paid", "Overdue"],
        ),
        "invoice_line_items": generate_rows(
            90,
            "line_item_id",
            invoice_id=[None, "x1", *(f"X{number}" for number in range(70))],
            category=[None, "Lesson", "lesson"],
            quantity=COUNTS,
            line_amount=MONEY_AMOUNTS,
        ),
        "sales_transactions": generate_rows(
            200,
            "transaction_id",
            member_id=MEMBER_ID_STRINGS,
            product_id=PRODUCT_IDS,
            transaction_date=DATES,
            quantity=COUNTS,
            unit_price=[*MONEY_AMOUNTS, Decimal("999999.99")],
            total_amount=MONEY_AMOUNTS,
        ),
        "export_files": [
            make_csv_export(
                "tournament_entries",
                generate_rows(
                    30,
                    entry_id=[None, "E1", "E2", "NA"],
                    tournament_id=tournament_ids,
                    member_id=MEMBER_ID_STRINGS,
                    registration_date=DATES,
                    draw_rank=COUNTS,
                    entry_fee_paid=MONEY_AMOUNTS,
                    final_placement=[None, "Champion", "Out,\nearly"],
                ),
            ),
            make_csv_export(
                "equipment_rentals",
                generate_rows(
                    30,
                    rental_id=["R1", "R2"],
                    member_id=MEMBER_ID_STRINGS,
                    product_id=PRODUCT_IDS,
                    rental_date=DATES,
                    return_date=DATES,
                    rental_fee=MONEY_AMOUNTS,
                    late_fee=MONEY_AMOUNTS,
                    was_returned=[None, "true", "false"],
                ),
            ),
            *(
                make_export_file(f"note{n}.csv", "court_usage", b"\xff", manifest=text)
                for n, text in enumerate(MANIFESTS)
            ),
        ],
    }
