"""Jobs that publish a single star schema table directly from the raw sources.

Each job validates its output against the published schema, creates or overwrites ``<target_dir>/<table>`` and
returns the stored table. If ``target_dir`` is omitted, a new directory under ``spark.checkpoint.dir`` is used.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.operators.frames import BUCKET_COLUMN
from slotflow.operators.history import VALIDITY_PARTITIONING
from slotflow.plans import courts
from slotflow.plans.club import Club
from slotflow.plans.graph import MEMBER_HISTORY, MODELS, QUARANTINE
from slotflow.plans.schemas import TABLE_CONTRACTS, select_published_columns
from slotflow.session import map_concurrently, with_settings
from slotflow.sources.folders import resolve_output_dir
from slotflow.sources.tables import Partitioning, StoredTable

# Without this, Spark reshuffles both sides of a join unless they are partitioned by all of the join keys.
_SUBSET_KEY_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def get_table_path(target_dir: str, name: str) -> str:
    """Return the path of a relation in the warehouse directory."""
    if name in TABLE_CONTRACTS or name == MEMBER_HISTORY:
        return f"{target_dir}/{name}"
    return (
        f"{target_dir}/{'quarantine' if name in QUARANTINE else 'intermediate'}/{name}"
    )


def open_table(
    spark: SparkSession,
    target_dir: str,
    name: str,
    tags: Mapping[str, str] | None = None,
) -> StoredTable:
    """Open a warehouse table for writing, with its published schema and partitioning."""
    if name in TABLE_CONTRACTS:
        contract = TABLE_CONTRACTS[name]
        return StoredTable(
            spark,
            get_table_path(target_dir, name),
            contract.columns,
            contract.partition_by,
            tags,
        )
    partition_by = VALIDITY_PARTITIONING if name == MEMBER_HISTORY else None
    return StoredTable(
        spark, get_table_path(target_dir, name), partition_by=partition_by, tags=tags
    )


def replace_table(club: Club, name: str, table: StoredTable) -> DataFrame:
    """Overwrite ``table`` with the named relation and read it back.

    The largest fact tables are clustered for writing before ids and strings are derived, to avoid shuffling those.
    Each table derives its own reservation ids, so the intermediate ``bookings`` table is stored without them.
    """
    if name in _CLUSTERED_BUILDERS and not club.is_given(name):
        return table.replace(
            build_clustered_fact(club, name, table.partition_by), is_clustered=True
        )
    return table.replace(
        club[name].drop("reservation_id") if name == "bookings" else club[name]
    )


def build_clustered_fact(club: Club, name: str, layout: Partitioning) -> DataFrame:
    """Build a large fact table with its rows already partitioned for the write tasks."""
    return _CLUSTERED_BUILDERS[name](club, layout)


def with_stored_weather(club: Club) -> Club:
    """Return a club that derives hourly weather from ``fct_weather``, which must have been built from all readings."""
    readings = TABLE_CONTRACTS["fct_weather"].partition_by.share_out(
        club["fct_weather"]
    )
    return club.using({"hourly_weather": courts.hourly_weather(readings)})


def _build_clustered_reservations(club: Club, layout: Partitioning) -> DataFrame:
    return club.using({"bookings": layout.cluster(club["bookings"])})[
        "fct_reservations"
    ]


def _build_clustered_events(club: Club, layout: Partitioning) -> DataFrame:
    return select_published_columns(
        _replan_with_distribution(club, "fct_reservation_events", layout.cluster),
        "fct_reservation_events",
    )


def _build_clustered_timeline(club: Club, _: Partitioning) -> DataFrame:
    return club.using(
        {
            "slots": _replan_with_distribution(
                club, "slots", ("reservation_date", *courts.COURT_KEY)
            )
        }
    )["fct_court_usage"]


def _build_clustered_hourly_usage(club: Club, layout: Partitioning) -> DataFrame:
    """Co-partition slots and weather by output bucket so the aggregation, join and write run in the same task."""
    weather = club["hourly_weather"]
    inputs = {
        "fct_court_usage": layout.share_out(club["fct_court_usage"]),
        "hourly_weather": (
            weather if BUCKET_COLUMN in weather.columns else layout.share_out(weather)
        ),
    }
    return with_settings(
        club.using(inputs)["fct_hourly_weather_usage"], _SUBSET_KEY_JOIN_CONF
    )


def _replan_with_distribution(club: Club, name: str, distribution: object) -> DataFrame:
    """Rebuild a relation's plan, passing ``distribution`` to its plan function to control the shuffle."""
    if club.is_given(name):
        return club[name]
    model = MODELS[name]
    return model.build(
        *(club[parent] for parent in model.inputs),
        distribution,
        **model.settings(club.config),
    )


_CLUSTERED_BUILDERS = {
    "fct_reservations": _build_clustered_reservations,
    "fct_reservation_events": _build_clustered_events,
    "fct_court_usage": _build_clustered_timeline,
    "fct_hourly_weather_usage": _build_clustered_hourly_usage,
}


def publish(club: Club, name: str, target_dir: str | None = None) -> DataFrame:
    """Write the named relation to its table and read it back."""
    return replace_table(
        club,
        name,
        open_table(club.spark, resolve_output_dir(club.spark, target_dir), name),
    )


def dim_members(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Publish one current, cleaned row per member, with age, age group and length of membership."""
    return publish(Club(spark, source_dir, config), "dim_members", target_dir)


def dim_coaches(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Publish one row per coach, with full name and years at the club."""
    return publish(Club(spark, source_dir, config), "dim_coaches", target_dir)


def dim_tournaments(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Publish one row per tournament, with its duration in days."""
    return publish(Club(spark, source_dir, config), "dim_tournaments", target_dir)


def dim_products(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Publish one row per shop product, with service and in-stock flags."""
    return publish(Club(spark, source_dir, config), "dim_products", target_dir)


def bridge_member_reservations(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Publish the bridge table linking members on the roster to their bookings."""
    return publish(
        Club(spark, source_dir, config), "bridge_member_reservations", target_dir
    )


def fct_reservations(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Publish one row per court booking with a stable id, and quarantine rows that cannot be parsed."""
    publish_table = partial(
        publish,
        Club(spark, source_dir, config),
        target_dir=resolve_output_dir(spark, target_dir),
    )
    return map_concurrently(
        spark, publish_table, ["fct_reservations", "unreadable_bookings"]
    )["fct_reservations"]


def fct_court_usage(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Publish the timeline in which every minute of every court-day is booked, free or closed."""
    return publish(Club(spark, source_dir, config), "fct_court_usage", target_dir)


def fct_daily_court_stats(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Publish daily utilization per court, excluding winter breaks."""
    return publish(Club(spark, source_dir, config), "fct_daily_court_stats", target_dir)


def fct_weather(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Publish one observation per venue and local time, flagged if the weather was ideal for tennis."""
    return publish(Club(spark, source_dir, config), "fct_weather", target_dir)


def fct_hourly_weather_usage(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Publish slot counts per court and start hour, joined with that hour's weather."""
    return publish(
        Club(spark, source_dir, config), "fct_hourly_weather_usage", target_dir
    )


def fct_reservation_events(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Publish played bookings with weekday, start hour and member attributes."""
    return publish(
        Club(spark, source_dir, config), "fct_reservation_events", target_dir
    )


def fct_lessons(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Publish lessons with weekday, coach and member attributes."""
    return publish(Club(spark, source_dir, config), "fct_lessons", target_dir)


def fct_tournament_entries(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Publish tournament registrations with tournament and member attributes."""
    return publish(
        Club(spark, source_dir, config), "fct_tournament_entries", target_dir
    )


def fct_matches(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Publish matches with tournament attributes, the winning side and the number of sets."""
    return publish(Club(spark, source_dir, config), "fct_matches", target_dir)


def fct_invoices(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Publish invoices with days to pay, status flags and member attributes."""
    return publish(Club(spark, source_dir, config), "fct_invoices", target_dir)


def fct_invoice_line_items(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Publish invoice line items with the invoice date and member id."""
    return publish(
        Club(spark, source_dir, config), "fct_invoice_line_items", target_dir
    )


def fct_sales_transactions(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Publish shop sales with gross and net amounts, plus product and member attributes."""
    return publish(
        Club(spark, source_dir, config), "fct_sales_transactions", target_dir
    )


def fct_equipment_rentals(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Publish rentals with duration and total fee, plus product and member attributes."""
    return publish(Club(spark, source_dir, config), "fct_equipment_rentals", target_dir)
