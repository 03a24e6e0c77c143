"""Test staging quarantine and strict parsing. The malformed values are synthetic test data."""

import pytest
from pyspark.errors import SparkRuntimeException

from slotflow import Club, ClubConfig, read_table
from slotflow.plans import views
from tests.builders import make_booking, make_member, make_weather_reading
from tests.comparison import assert_rows_equal

STRICT_CONFIG = ClubConfig(strict_parsing=True)


def test_staged_and_quarantined_bookings_reconcile_with_source(
    spark, awkward_dir, target_dir
):
    staged_df = views.stg_reservations(spark, awkward_dir, target_dir)
    quarantine_df = read_table(spark, f"{target_dir}/quarantine/unreadable_bookings")
    assert (
        staged_df.count() + quarantine_df.count()
        == Club(spark, awkward_dir)["court_usage"].count()
    )
    assert_rows_equal(
        quarantine_df.groupBy("reason").count(),
        [
            ("unreadable date", 4),
            ("unreadable start time", 14),
            ("unreadable end time", 8),
            ("unreadable court", 4),
        ],
    )


def test_invalid_values_are_quarantined(spark, sources, target_dir):
    source_dir = sources(
        club_members=[
            make_member(
                1,
                lid_sinds="31/02/2020",
                padel_speelsterkte=99.0,
                clubapp_login="never",
            ),
            make_member(2),
        ],
        weather_data=[
            make_weather_reading("2023-06-15T09:00:00", severerisk=100.0, uvindex=3.0)
        ],
    )
    views.stg_club_members(spark, source_dir, target_dir)
    views.stg_weather(spark, source_dir, target_dir)
    assert_rows_equal(
        read_table(spark, f"{target_dir}/quarantine/lost_member_values").drop(
            "loaded_at"
        ),
        [
            ("1", "padel_level", "99.0", "oversized number"),
            ("1", "member_since", "31/02/2020", "unreadable date"),
        ],
    )
    assert_rows_equal(
        read_table(spark, f"{target_dir}/quarantine/lost_weather_values").drop(
            "loaded_at"
        ),
        [("7_2023-06-15T09:00:00", "severe_risk", "100.0", "oversized number")],
    )


@pytest.mark.parametrize(
    ("job", "source", "good", "bad", "message"),
    [
        (
            views.stg_reservations,
            "court_usage",
            make_booking("9:00", None),
            make_booking("9.00", None),
            "unreadable start time",
        ),
        (
            views.stg_club_members,
            "club_members",
            make_member(1),
            make_member(1, geboortedatum="soon"),
            "date in geboortedatum",
        ),
        (
            views.stg_weather,
            "weather_data",
            make_weather_reading("soon"),
            make_weather_reading("soon", precipprob=9999),
            "number in precipprob",
        ),
    ],
)
def test_strict_parsing_fails_only_on_invalid_values(
    spark, sources, job, source, good, bad, message
):
    assert job(spark, sources(**{source: [good]}), config=STRICT_CONFIG).count() == 1
    with pytest.raises(SparkRuntimeException, match=message):
        job(spark, sources(**{source: [good, bad]}), config=STRICT_CONFIG).count()


def test_staging_views_can_be_joined_in_sql(spark, sample_dir):
    views.publish_staging_views(spark, sample_dir)
    assert (
        spark.sql(
            "SELECT 1 FROM stg_equipment_rentals JOIN stg_products USING (product_id)"
        ).count()
        > 0
    )
