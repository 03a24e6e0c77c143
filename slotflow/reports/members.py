"""Reports on member activity, retention and playing groups.

The central desk books under a single member ID, which makes bookings heavily skewed on that key. These reports
therefore pre-aggregate bookings per member before joining.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.functions.dates import elapsed_months, truncate_to_month, month_start
from slotflow.functions.numbers import percentage, sum_if, sum_money
from slotflow.functions.text import normalize_text
from slotflow.operators.components import connected_components
from slotflow.operators.frames import union_by_name
from slotflow.operators.joins import join_dimension
from slotflow.plans.club import Club
from slotflow.plans.courts import deduplicate_bookings
from slotflow.plans.graph import MEMBER_HISTORY

# An HLL sketch with 2^14 registers has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def usage_by_member_segment(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Aggregate monthly bookings by gender, age group and membership type. Unmatched bookers get a null segment."""
    club = Club(spark, source_dir, config)
    segment_cols = ["gender", "age_group", "current_type_of_membership"]
    per_booker_df = (
        club["played_bookings"]
        .groupBy("member_id", truncate_to_month("reservation_date").alias("month"))
        .agg(
            F.count("*").alias("bookings"),
            F.count_if("is_weekend").alias("weekend_bookings"),
            sum_if(F.col("duration_in_mins") > 0, "duration_in_mins").alias(
                "booked_minutes"
            ),
        )
    )
    enriched_df = join_dimension(
        per_booker_df,
        club["dim_members"],
        ["member_id"],
        ["true AS is_member", *segment_cols],
    )
    return enriched_df.groupBy("month", *segment_cols).agg(
        F.sum("bookings").alias("bookings"),
        F.sum("weekend_bookings").alias("weekend_bookings"),
        F.count("is_member").alias("members"),
        F.sum("booked_minutes").alias("booked_minutes"),
    )


def member_activity_summary(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Summarize bookings, lessons, matches, invoices and shop spending in one row per member.

    The sources are unioned and aggregated once to avoid join fan-out.
    """
    club = Club(spark, source_dir, config)
    players_df = club["tournament_matches"].selectExpr(
        "winner_member_id",
        "explode(array_distinct(array(player1_member_id, player2_member_id))) AS member",
    )
    activity_df = union_by_name(
        [
            club["club_members"].selectExpr(
                "string(clublidnummer) AS member", "clublidnummer AS member_id"
            ),
            club["played_bookings"].selectExpr(
                "string(member_id) AS member", "reservation_date"
            ),
            club["lessons"].selectExpr(
                "member_id AS member", "status = 'Completed' AS completed"
            ),
            players_df.selectExpr("member", "member <=> winner_member_id AS won"),
            club["invoices"].selectExpr(
                "member_id AS member", "total_amount AS invoiced"
            ),
            club["sales_transactions"].selectExpr(
                "member_id AS member", "total_amount AS spent"
            ),
        ]
    )
    summary_df = activity_df.groupBy("member").agg(
        F.max("member_id").alias("member_id"),
        F.count("reservation_date").alias("bookings"),
        F.max("reservation_date").alias("last_booking_date"),
        F.count_if("completed").alias("lessons_completed"),
        F.count("won").alias("matches_played"),
        F.count_if("won").alias("matches_won"),
        sum_money("invoiced").alias("invoiced_amount"),
        sum_money("spent").alias("shop_amount"),
    )
    return summary_df.filter("member_id IS NOT NULL").drop("member")


def member_cohort_retention(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Compute the percentage of each monthly signup cohort that played in its signup month and each later month."""
    club = Club(spark, source_dir, config)
    cohort_members_df = (
        club["dim_members"]
        .select("member_id", truncate_to_month("member_since").alias("cohort_month"))
        .filter(
            F.col("cohort_month").between(month_start(config.start_date), config.as_of)
        )
    )
    member_months_df = (
        club["played_bookings"]
        .select("member_id", truncate_to_month("reservation_date").alias("month"))
        .distinct()
    )
    # The collected list stays small: it has at most one entry per calendar month.
    active_months_df = member_months_df.groupBy("member_id").agg(
        F.collect_list("month").alias("active_months")
    )
    months_since = F.explode(
        F.sequence(F.lit(0), elapsed_months("cohort_month", F.lit(config.as_of)))
    )
    is_active = F.array_contains(
        "active_months", F.add_months("cohort_month", "months_since")
    )
    return (
        cohort_members_df.join(active_months_df, "member_id", "left")
        .withColumn("months_since", months_since)
        .groupBy("cohort_month", "months_since")
        .agg(
            F.count("*").alias("cohort_size"),
            F.count_if(is_active).alias("active_members"),
        )
        .withColumn(
            "active_pct",
            percentage("active_members", "cohort_size").cast("decimal(5,2)"),
        )
    )


def membership_movements(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Build a membership roll-forward by month and tier: opening count, three inflows, two outflows and closing count.

    Uses each member's latest version per month, which is active unless it has a cancellation reason. Intervals between
    versions are aggregated before being exploded into months, so the explode does not grow with the member count.
    """
    tier = F.when(
        F.isnull("reasons_for_cancellation"),
        F.struct(F.col("current_type_of_membership").alias("tier")),
    )
    history_df = Club(spark, source_dir, config)[MEMBER_HISTORY]
    latest_state = F.max_by(tier, "valid_from").alias("state")
    states_df = history_df.groupBy(
        "member_id", truncate_to_month("valid_from").alias("since")
    ).agg(latest_state)
    # Window partitions stay small: each has at most one row per calendar month.
    member_window = Window.partitionBy("member_id").orderBy("since")
    prev_state = F.lag("state").over(member_window)
    next_state = F.lead("state").over(member_window)
    state = F.col("state")
    inflow_type = F.when(F.lag("since").over(member_window).isNull(), "joined").when(
        prev_state.isNull(), "rejoined"
    )
    intervals_df = states_df.withColumns(
        {
            "until": F.lead("since").over(member_window),
            "came": inflow_type.when(prev_state != state, "moved_in"),
            "went": F.when(next_state.isNull(), "cancelled").when(
                next_state != state, "moved_out"
            ),
        }
    )
    interval_counts_df = (
        intervals_df.filter("state IS NOT NULL")
        .groupBy("state.tier", "since", "until", "came", "went")
        .count()
    )
    first_month = F.greatest("since", F.lit(month_start(config.start_date)))
    last_month = F.least("until", F.lit(month_start(config.as_of)))
    month = F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH")))
    monthly_groups = (
        interval_counts_df.filter(first_month <= last_month)
        .withColumn("month", month)
        .groupBy("month", "tier")
    )
    metric_conditions = {
        "opening_members": "month > since",
        **{
            flow: f"month = since AND came = '{flow}'"
            for flow in ("joined", "rejoined", "moved_in")
        },
        **{
            flow: f"month = until AND went = '{flow}'"
            for flow in ("moved_out", "cancelled")
        },
        "closing_members": "NOT month <=> until",
    }
    return monthly_groups.agg(
        *(
            sum_if(F.expr(condition), "count").alias(name)
            for name, condition in metric_conditions.items()
        )
    )


def approx_active_bookers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct bookers per venue and month, per venue, per month and overall.

    Distinct counts are not additive, so the totals are computed by merging HLL sketches from the finest grain.
    """
    bookings_df = Club(spark, source_dir)["readable_bookings"].filter(
        "member_id IS NOT NULL"
    )
    sketches_df = bookings_df.groupBy(
        "venue_id", truncate_to_month("reservation_date").alias("month")
    ).agg(
        F.count("*").alias("booking_rows"),
        F.hll_sketch_agg("member_id", _HLL_LG_CONFIG_K).alias("bookers"),
    )
    totals_df = sketches_df.cube("venue_id", "month").agg(
        F.expr(
            "elt(int(grouping_id()) + 1, 'venue_month', 'venue', 'month', 'all')"
        ).alias("grain"),
        F.sum("booking_rows").alias("booking_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("bookers")).alias("active_bookers"),
    )
    return totals_df.select(
        "grain", "venue_id", "month", "booking_rows", "active_bookers"
    )


def playing_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each venue's connected components of players, linked directly by a booking or through shared partners."""
    player_names = F.array(
        *(normalize_text(f"player_{number}") for number in range(1, 5))
    )
    booking_players_df = deduplicate_bookings(
        Club(spark, source_dir)["readable_bookings"]
    ).select("venue_id", F.filter(player_names, lambda name: name != "").alias("party"))
    # Linking a booking's players to just one of them yields the same components as linking every pair.
    edges_df = booking_players_df.select(
        "venue_id", F.array_min("party").alias("a"), F.explode("party").alias("b")
    )
    components_df = connected_components(edges_df, ["venue_id"])
    group_keys = ["venue_id", "component"]
    with_size_df = join_dimension(
        components_df,
        components_df.groupBy(*group_keys).count(),
        group_keys,
        ["count AS group_size"],
    )
    return with_size_df.selectExpr(
        "venue_id", "node AS player_name", "component AS group_name", "group_size"
    )
