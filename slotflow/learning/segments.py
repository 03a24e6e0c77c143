"""Segment members by booking behaviour using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.learning.scoring import feature_vector
from slotflow.operators.joins import semi_join
from slotflow.plans.club import Club
from slotflow.sources.folders import materialize

EVENING_START_HOUR = 18


def segment_members(
    spark: SparkSession,
    source_dir: str,
    config: ClubConfig = DEFAULTS,
    segments: int = 5,
) -> DataFrame:
    """Cluster members with played bookings by booking count, weekend share and evening share."""
    club = Club(spark, source_dir, config)
    booking_stats_df = (
        club["played_bookings"]
        .groupBy("member_id")
        .agg(
            F.count("*").alias("bookings"),
            F.expr("count_if(is_weekend) / count(*) AS weekend_share"),
            F.expr(
                f"count_if(start_hour >= {EVENING_START_HOUR}) / count(*) AS evening_share"
            ),
        )
    )
    members_df = materialize(
        semi_join(booking_stats_df, club["stg_club_members"], ["member_id"])
    )
    scaled_cols = _standardise_features(
        members_df, [F.log("bookings"), F.col("weekend_share"), F.col("evening_share")]
    )
    if not scaled_cols:
        return members_df.withColumn("segment", F.lit(0))
    features_df = members_df.withColumn("features", feature_vector(scaled_cols))
    model = KMeans(
        k=segments, seed=1, maxIter=100, tol=0.02, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def _standardise_features(rows: DataFrame, features: list[Column]) -> list[Column]:
    """Convert features to z-scores so that none dominates the distance. Constant features are dropped."""
    stat_exprs = (
        F.when(F.min(col) < F.max(col), F.array(F.avg(col), F.stddev_pop(col)))
        for col in features
    )
    feature_stats = rows.agg(*stat_exprs).first()
    return [
        (col - stats[0]) / stats[1]
        for col, stats in zip(features, feature_stats, strict=True)
        if stats
    ]
