"""Test column functions against hand-computed expected values. All malformed text is synthetic."""

import math
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from slotflow.config import DEFAULTS
from slotflow.functions import clock, dates, json_text, keys, numbers, text, weather
from slotflow.operators.frames import create_local_df

CASES = {
    "normalize_text": (
        text.normalize_text,
        "a string",
        [
            (" Less\t IS ", "less is"),
            ("a\n", "a "),
            ("É\xa0É", "é\xa0é"),
            ("ΟΔΟΣ", "οδος"),
            ("", ""),
            (None, None),
        ],
    ),
    "yes_no": (
        text.parse_yes_no,
        "a string",
        [(" JA ", True), ("Nee", False), ("yes", None), ("", None)],
    ),
    "places": (
        text.title_case_places,
        "a string",
        [
            ("IJVERLAAR NB", "IJverlaar NB"),
            ("OUD-BREKKEL", "Oud-Brekkel"),
            ("GORPEN (OOST)", "Gorpen (Oost)"),
            ("'S-HAVERDONK", "'s-Haverdonk"),
            ("NIEUW IJZEL", "Nieuw Ijzel"),
            ("NL", "Nl"),
            ("worpum", "worpum"),
        ],
    ),
    "resource_number": (
        text.extract_resource_number,
        "a string",
        [
            ("Baan 3", 3),
            ("Baan 10", 0),
            ("COURT-X", None),
            ("Baan 3 ", None),
            ("", None),
            (None, None),
        ],
    ),
    "headers": (
        text.sanitize_headers,
        "a array<string>",
        [
            (["Huisnr.", " TYPE ", "Bedrag (EUR)"], ["huisnr", "type", "bedrag_eur"]),
            (
                ["E-mail", "Naam", "E mail", "e_mail"],
                ["e_mail", "naam", "e_mail_1", "e_mail_2"],
            ),
            ([], []),
        ],
    ),
    "one_digit": (
        partial(numbers.narrow_to_digits, digits=1),
        "a double",
        [
            (6.5, 7),
            (-2.5, -3),
            (9.49, 9),
            (9.5, None),
            (0.49999999999999994, 0),
            (math.nan, None),
            (-math.inf, None),
        ],
    ),
    "nearest_bigint": (
        numbers.nearest_bigint,
        "a double",
        [
            (1.5, 2),
            (-1.5, -2),
            (2.0**62, 2**62),
            (-(2.0**63), -(2**63)),
            (2.0**63, None),
            (math.nan, None),
        ],
    ),
    "float": (
        numbers.parse_float,
        "a string",
        [("7.25", 7.25), ("-1e2", -100.0), ("7,5", None), ("7f", None)],
    ),
    "decades": (
        numbers.bucket_decades,
        "a int",
        [(39, 30), (40, 40), (-1, -10), (None, None)],
    ),
    "percentage": (
        numbers.percentage,
        "a bigint, b bigint",
        [
            (1, 800, Decimal("0.13")),
            (2, 3, Decimal("66.67")),
            (2**62, 2**62, Decimal("100.00")),
            (0, 0, None),
        ],
    ),
    "day_first": (
        dates.parse_day_first_dates,
        "a string",
        [
            ("01/02/2020", date(2020, 2, 1)),
            ("1/2/2020", date(2020, 2, 1)),
            ("31/02/2020", None),
            ("1/2/20", None),
        ],
    ),
    "local_time_in_the_spring_gap": (
        dates.parse_local_timestamp,
        "a string",
        [
            ("2023-03-26T02:30:00", datetime(2023, 3, 26, 2, 30)),
            ("2023-03-26T02:30:00Z", None),
            ("2023-03-26", None),
        ],
    ),
    "years": (
        dates.elapsed_years,
        "a date, b date",
        [(date(2000, 12, 31), date(2001, 1, 1), 1)],
    ),
    "months": (
        dates.elapsed_months,
        "a date, b date",
        [(date(2001, 1, 1), date(2000, 12, 31), -1)],
    ),
    "long_weekdays": (
        lambda day: F.concat_ws(
            " ", *dates.weekday_columns(day, sunday=1, full_names=True).values()
        ),
        "a date",
        [(date(2023, 6, 18), "1 Sunday true"), (date(2023, 6, 15), "5 Thursday false")],
    ),
    "winter_break": (
        partial(dates.flag_closed_season, seasons=DEFAULTS.winter_breaks),
        "a date",
        [
            (date(2022, 3, 19), True),
            (date(2022, 3, 20), False),
            (date(2022, 12, 6), True),
        ],
    ),
    "no_breaks": (
        partial(dates.flag_closed_season, seasons=()),
        "a date",
        [(date(2022, 1, 1), False)],
    ),
    "mixed_times": (
        clock.parse_mixed_times,
        "a string",
        [
            ("9:05", 32700),
            ("23:59:59", 86399),
            ("1899-12-30 09:05:00", 32700),
            ("24:00", None),
            ("9:5", None),
        ],
    ),
    "clock_text": (
        clock.format_clock,
        "a int",
        [(0, "00:00:00"), (32707, "09:05:07"), (86400, "00:00:00"), (None, None)],
    ),
    "twelve_hours": (
        clock.convert_12h_times,
        "a string",
        [
            ("2:00:00 pm", "14:00:00"),
            ("12:15:00pm", "12:15:00"),
            ("9:05:00 am", "9:05:00"),
            ("12:30:00 am", "00:30:00"),
            ("14:00:00", None),
            ("13:00:00 pm", None),
        ],
    ),
    "surrogate_key": (
        keys.surrogate_key,
        "a int, b date, c string",
        [(1, date(2023, 6, 15), "09:00:00", "85dd088ed453db25f25a1288177eaf0f")],
    ),
    "readable_key": (
        keys.readable_key,
        "a int, b date",
        [(1, date(2023, 6, 15), "1_2023-06-15"), (1, None, None)],
    ),
    "ideal_weather": (
        weather.flag_ideal_weather,
        "a double, b double, c double",
        [
            (10.0, 0.0, 20.0, True),
            (35.1, 0.0, 5.0, False),
            (None, 0.0, 5.0, None),
            (None, 1.0, 5.0, False),
        ],
    ),
    "json_object": (
        lambda column: json_text.json_object(column).isNotNull(),
        "a string",
        [
            (' {"a": 1}\n', True),
            ('"{\\"a\\": 1}"', True),
            ('{"a": 1, "a": 2}', True),
            ('{"a": 1} {}', False),
            ('{"a": 1}, {}', False),
            ('{"a": 1}, "x"]', False),
            ('{"a": 1,}', False),
            ('{"a": NaN}', False),
            ('{"a": 01}', False),
            ("{a: 1}", False),
            ('"{}" x', False),
            ("null", False),
        ],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_column_function_returns_expected_values(spark, case):
    function, schema, examples = CASES[case]
    input_df = create_local_df(spark, [example[:-1] for example in examples], schema)
    # Without the shuffle, Spark would constant-fold the literal rows during planning and never run generated code.
    indexed_df = input_df.withColumn("n", F.monotonically_increasing_id()).repartition(
        1
    )
    results = (
        indexed_df.select("n", function(*input_df.columns).alias("result"))
        .toArrow()
        .sort_by("n")
    )
    assert results["result"].to_pylist() == [example[-1] for example in examples]
