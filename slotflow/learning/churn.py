"""Member churn prediction."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.functions.dates import elapsed_months, elapsed_years, local_timestamp
from slotflow.learning.scoring import with_predicted_probability
from slotflow.operators.history import get_snapshots_as_of
from slotflow.plans.club import Club
from slotflow.plans.graph import MEMBER_HISTORY
from slotflow.plans.staging import readable_bookings, stage_bookings
from slotflow.sources.folders import materialize

HORIZON_MONTHS = 6
_RECENT_DAYS = 90


def predict_member_churn(
    spark: SparkSession,
    source_dir: str,
    learn_at: datetime = datetime(2022, 7, 2),
    score_at: datetime = datetime(2023, 7, 2),
) -> DataFrame:
    """Return the six-month churn probability and actual outcome for each member active at ``score_at``.

    The model is trained on members active at ``learn_at``. Its features (recent bookings, age and tenure) are
    point-in-time: they only use data loaded by the respective timestamp.
    """
    club = Club(spark, source_dir)
    required_columns = [
        "member_id",
        "reasons_for_cancellation",
        "birth_date",
        "member_since",
        "valid_from",
        "valid_to",
    ]
    history_df = materialize(club[MEMBER_HISTORY].select(*required_columns))
    numeric_features = [
        F.log1p("recent_bookings"),
        F.expr("age BETWEEN 18 AND 35"),
        F.expr("months_a_member < 12"),
    ]
    training_df = materialize(
        _active_members_as_of(history_df, club["court_usage"], learn_at)
    )
    scoring_df = _active_members_as_of(history_df, club["court_usage"], score_at)
    predictions_df = with_predicted_probability(
        scoring_df, training_df, "cancelled", numeric_features, [], "churn_probability"
    )
    return predictions_df.select("member_id", "cancelled", "churn_probability")


def _active_members_as_of(
    history_df: DataFrame, raw_bookings_df: DataFrame, instant: datetime
) -> DataFrame:
    """Return the members active at ``instant``, with their point-in-time features and churn label."""
    as_of_ts = local_timestamp(instant)
    as_of_date = F.lit(instant.date())
    valid_from = F.col("valid_from")
    churned_df = (
        history_df.filter("reasons_for_cancellation IS NOT NULL")
        .filter(
            (valid_from > as_of_ts)
            & (valid_from <= as_of_ts + F.expr(f"INTERVAL {HORIZON_MONTHS} MONTHS"))
        )
        .groupBy("member_id")
        .agg(F.min(valid_from).alias("cancelled_at"))
    )
    booking_counts_df = (
        readable_bookings(
            stage_bookings(raw_bookings_df.filter(F.col("loaded_at") <= as_of_ts))
        )
        .filter(F.col("reservation_date") > as_of_date - _RECENT_DAYS)
        .groupBy("member_id")
        .agg(F.count("*").alias("recent_bookings"))
    )
    active_df = get_snapshots_as_of(history_df, [instant]).filter(
        "reasons_for_cancellation IS NULL"
    )
    return (
        active_df.join(booking_counts_df, "member_id", "left")
        .join(churned_df, "member_id", "left")
        .select(
            "member_id",
            "recent_bookings",
            elapsed_years("birth_date", as_of_date).alias("age"),
            elapsed_months("member_since", as_of_date).alias("months_a_member"),
            F.col("cancelled_at").isNotNull().alias("cancelled"),
        )
    )
