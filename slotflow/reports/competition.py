"""Standings and ratings from tournament results. Players need not be members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.functions.numbers import percentage, sum_if, sum_money
from slotflow.operators.frames import create_local_df, union_by_name
from slotflow.operators.joins import join_dimension
from slotflow.operators.ordering import with_rank
from slotflow.plans.activities import filter_decided_matches
from slotflow.plans.club import Club
from slotflow.sources.folders import ScratchCopy, new_scratch_dir
from slotflow.sources.tables import Partitioning, StoredTable

# Elo parameters: a new player's rating, the maximum change per match, and the rating difference for 10-to-1 odds.
INITIAL_RATING = 1500
K_FACTOR = 32
ELO_SCALE = 400


def season_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank players within each season and tournament category by titles, then wins."""
    season_key = ["season_year", "tournament_category"]
    matches = filter_decided_matches(Club(spark, source_dir)["fct_matches"]).filter(
        "season_year IS NOT NULL"
    )
    appearances = matches.selectExpr(
        *season_key,
        "round_name",
        "stack(2, winner, true, loser, false) AS (member_id, won)",
    )
    player_totals = appearances.groupBy(*season_key, "member_id").agg(
        F.count("*").alias("played"),
        F.count_if("won").alias("won"),
        F.expr("count_if(won AND round_name = 'Final')").alias("titles"),
    )
    return with_rank(player_totals, season_key, ["titles", "won"], "place")


def tournament_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each tournament's fill rate, fees paid, court minutes and number of unregistered players.

    Entries and matches are unioned and aggregated, first by player, to avoid join fan-out.
    """
    club = Club(spark, source_dir)
    entries = club["stg_tournament_entries"].withColumn("is_entry", F.lit(True))
    unpivot_expr = "stack(2, player1_member_id, true, player2_member_id, false) AS (member_id, counts)"
    appearances = club["stg_tournament_matches"].selectExpr(
        "tournament_id", "duration_minutes", unpivot_expr
    )
    player_totals = (
        union_by_name([entries, appearances])
        .groupBy("tournament_id", "member_id")
        .agg(
            F.count("is_entry").alias("entries"),
            sum_money("entry_fee_paid").alias("fees"),
            F.count_if("counts").alias("matches"),
            sum_if(F.expr("counts AND duration_minutes > 0"), "duration_minutes").alias(
                "minutes"
            ),
        )
    )
    totals = player_totals.groupBy("tournament_id").agg(
        F.sum("entries").alias("entry_count"),
        F.expr("count_if(member_id IS NOT NULL AND entries > 0) AS entrants"),
        sum_money("fees").alias("fees_paid"),
        F.sum("matches").alias("match_count"),
        F.sum("minutes").alias("court_minutes"),
        F.expr(
            "count_if(member_id IS NOT NULL AND entries = 0) AS unregistered_players"
        ),
    )
    tournament_summary = (
        club["dim_tournaments"]
        .join(totals, "tournament_id", "left")
        .fillna(0, totals.columns[1:])
    )
    fill_pct = F.when(
        F.col("max_participants") > 0, percentage("entrants", "max_participants")
    ).alias("fill_pct")
    return tournament_summary.select(
        *(
            "tournament_id",
            "tournament_name",
            "season_year",
            "entry_count",
            "entrants",
            fill_pct,
            "fees_paid",
        ),
        *("match_count", "court_minutes", "unregistered_players"),
    )


def player_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each player's Elo rating, using calendar months as rating periods.

    Matches use the ratings from the start of their month, so they are processed in parallel and only the months
    run sequentially. Ratings are materialized after each month to truncate the lineage.
    """
    matches = filter_decided_matches(
        Club(spark, source_dir)["tournament_matches"]
    ).filter("match_date IS NOT NULL")
    results = StoredTable(
        spark,
        f"{new_scratch_dir(spark, 'ratings')}/results",
        None,
        Partitioning("period", "period"),
    )
    month_index = F.expr("year(match_date) * 12 + month(match_date)")
    results.replace(
        matches.groupBy(month_index.alias("period"), "winner", "loser").count()
    )
    ratings = ScratchCopy(
        create_local_df(
            spark, [], "member_id string, matches_played bigint, gained double"
        )
    )
    for period in sorted(filter(str.isdigit, results.partitions), key=int):
        previous_ratings = ratings
        ratings = ScratchCopy(_update_ratings(ratings.rows, results.read([period])))
        previous_ratings.release()
    return ratings.rows.selectExpr(
        "member_id", "matches_played", f"{INITIAL_RATING} + gained AS rating"
    )


def _update_ratings(ratings: DataFrame, results: DataFrame) -> DataFrame:
    """Apply one month of results to the ratings. ``gained`` is the offset from ``INITIAL_RATING``, 0 for new players."""
    for side in ("winner", "loser"):
        side_ratings = ratings.withColumnRenamed("member_id", side)
        results = join_dimension(
            results, side_ratings, [side], [f"gained AS {side}_gained"]
        )
    rating_diff = F.expr("coalesce(winner_gained, 0) - coalesce(loser_gained, 0)")
    points = F.col("count") * K_FACTOR / (1 + 10 ** (rating_diff / ELO_SCALE))
    rating_changes = results.withColumn("points", points).selectExpr(
        "stack(2, winner, count, points, loser, count, -points) AS (member_id, matches_played, gained)"
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("matches_played", "gained"))
    return ratings.unionByName(rating_changes).groupBy("member_id").agg(*sum_exprs)
