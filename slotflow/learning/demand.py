"""Court demand forecasting."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.functions.numbers import exceeds
from slotflow.learning.scoring import feature_vector
from slotflow.plans.club import Club
from slotflow.plans.courts import COURT_KEY, COURT_DAY_KEY, is_on_grid
from slotflow.sources.folders import materialize

_WEATHER_SHARES = ("wet_share", "heavy_rain_share", "ideal_share")


def forecast_court_demand(
    spark: SparkSession,
    source_dir: str,
    config: ClubConfig = DEFAULTS,
    forecast_from: date = date(2023, 9, 1),
) -> DataFrame:
    """Predict each court's daily booked minutes from ``forecast_from`` onward, alongside actuals and a baseline.

    The baseline is the court's mean before that date. A single ridge regression across all courts estimates the
    relative effect of month, weekday and weather on the baseline. The model therefore has only a few dozen
    coefficients regardless of the number of courts, and is fitted in one pass.
    """
    club = Club(spark, source_dir, config)
    reservation_date = F.col("reservation_date")
    baseline = F.avg(
        F.when(reservation_date < forecast_from, F.col("booked_minutes"))
    ).over(Window.partitionBy(*COURT_KEY))
    features_df = materialize(
        club["fct_daily_court_stats"]
        .filter(is_on_grid(config))
        .select(*COURT_DAY_KEY, "booked_minutes", baseline.alias("baseline_minutes"))
        .join(_daily_weather(club), ["venue_id", "reservation_date"], "left")
    ).withColumn(
        "features",
        feature_vector(
            [F.col("baseline_minutes") * f.cast("double") for f in _demand_features()]
        ),
    )

    training_df = features_df.filter(
        (reservation_date < forecast_from) & (F.col("baseline_minutes") > 0)
    )
    forecast_df = features_df.filter(reservation_date >= forecast_from)
    if training_df.isEmpty():
        forecast_df = forecast_df.withColumn("prediction", F.lit(0.0))
    else:
        labelled_df = training_df.selectExpr(
            "features", "booked_minutes - baseline_minutes AS label"
        )
        forecast_df = (
            LinearRegression(solver="normal", fitIntercept=False, regParam=1.0)
            .fit(labelled_df)
            .transform(forecast_df)
        )

    open_minutes = (config.hours.closes - config.hours.opens) / 60
    predicted_minutes = F.expr(
        f"least(greatest(baseline_minutes + prediction, 0), {open_minutes}D) AS predicted_minutes"
    )
    return forecast_df.select(
        *COURT_DAY_KEY, "booked_minutes", "baseline_minutes", predicted_minutes
    )


def _demand_features() -> list[Column]:
    return [
        *(F.expr(f"month(reservation_date) = {month}") for month in range(1, 13)),
        *(F.expr(f"weekday(reservation_date) = {weekday}") for weekday in range(7)),
        F.expr("wet_share IS NULL"),
        *map(F.col, _WEATHER_SHARES),
    ]


def _daily_weather(club: Club) -> DataFrame:
    """Return the fraction of opening-hours readings with rain, heavy rain and ideal weather, per venue and day."""
    opens, closes = club.config.hours
    flags = [
        exceeds("precipitation", 0),
        exceeds("precipitation", club.config.rain_alert_mm),
        F.col("ideal_weather"),
    ]
    shares = [
        (F.count_if(flag) / F.count("*")).alias(name)
        for flag, name in zip(flags, _WEATHER_SHARES, strict=True)
    ]
    return (
        club["fct_weather"]
        .filter((F.hour("datetime") * 3600).between(opens, closes - 1))
        .groupBy("venue_id", F.col("datetime").cast("date").alias("reservation_date"))
        .agg(*shares)
    )
