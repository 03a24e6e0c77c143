"""Delivery quality reports for the source systems: late-arriving, duplicate and unparseable data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.functions.dates import truncate_to_month
from slotflow.functions.numbers import percentage
from slotflow.operators.frames import union_by_name
from slotflow.operators.joins import join_dimension
from slotflow.plans.club import Club
from slotflow.plans.staging import parse_bookings
from slotflow.sources.folders import materialize

_LOOKBACKS_IN_DAYS = (0, 1, 7, 30, 90)


def late_booking_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, per venue and lookback window, the bookings loaded more than that many days after their date of play.

    Daily incremental loads miss these bookings, so use this report to choose ``lookback_days``.
    """
    delays_df = (
        parse_bookings(Club(spark, source_dir)["court_usage"])
        .filter("reason IS NULL")
        .groupBy(
            "venue_id",
            F.expr("datediff(date(loaded_at), reservation_date) AS days_late"),
        )
        .count()
    )
    return (
        delays_df.withColumn(
            "lookback_days", F.explode(F.lit(list(_LOOKBACKS_IN_DAYS)))
        )
        .groupBy("venue_id", "lookback_days")
        .agg(
            F.sum("count").alias("booking_rows"),
            F.expr("sum(IF(days_late > lookback_days, count, 0)) AS late_rows"),
        )
        .withColumn("late_pct", percentage("late_rows", "booking_rows"))
    )


def duplicate_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return files identical to an earlier one from the same source and venue. Landing keeps both files' records."""
    files_df = materialize(
        Club(spark, source_dir)["export_files"]
        .filter("length(content) > 0")
        .selectExpr(
            "file_path",
            "loaded_at",
            "struct(source_name, venue_id, sha2(content, 256) AS digest) AS sent",
        )
    )
    earliest_df = files_df.groupBy("sent").agg(
        F.min(F.struct("loaded_at", "file_path")).alias("first")
    )
    duplicates_df = join_dimension(
        files_df, earliest_df, ["sent"], ["first.file_path AS first_path"]
    ).filter("file_path <> first_path")
    return duplicates_df.select("file_path", "sent.source_name", "first_path")


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count staging parse failures by source, reason and load month. A spike indicates that an export changed."""
    club = Club(spark, source_dir)
    reason_expr = "issue || ' in ' || column_name AS reason"
    failures_df = union_by_name(
        [
            club["unreadable_bookings"].selectExpr(
                "'court_usage' AS source_name", "reason", "loaded_at"
            ),
            club["lost_member_values"].selectExpr(
                "'club_members' AS source_name", reason_expr, "loaded_at"
            ),
            club["lost_weather_values"].selectExpr(
                "'weather_data' AS source_name", reason_expr, "loaded_at"
            ),
        ]
    )
    by_month = failures_df.groupBy(
        "source_name", "reason", truncate_to_month("loaded_at").alias("month")
    )
    return by_month.agg(F.count("*").alias("findings"))
