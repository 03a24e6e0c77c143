"""Jobs that detect schema drift from a table's published schema, and data drift between its builds."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.functions.dates import truncate_to_month
from slotflow.operators.checks import compare_tables
from slotflow.operators.frames import create_local_df, union_by_name
from slotflow.plans.club import Club
from slotflow.plans.publish import open_table, get_table_path
from slotflow.plans.schemas import TABLE_CONTRACTS
from slotflow.sources.folders import materialize, new_scratch_dir
from slotflow.sources.raw import read_raw_table
from slotflow.sources.tables import SchemaDriftError, read_table
from slotflow.warehouse.loads import INCREMENTAL_LOADERS

# Raw sources similar enough to a published table to be written to it by mistake.
_DEFAULT_RAW_CANDIDATES = {
    "fct_lessons": "lessons",
    "fct_invoices": "invoices",
    "dim_products": "products",
    "fct_sales_transactions": "sales_transactions",
}

_DRIFT_COUNT_CONDITIONS = {
    "stored_rows": "stored IS NOT NULL",
    "rebuilt_rows": "rebuilt IS NOT NULL",
    "equal_rows": "stored = rebuilt",
    "changed_rows": "stored <> rebuilt",
    "missing_rows": "stored IS NULL",
    "extra_rows": "rebuilt IS NULL",
}


def check_schema_contract(
    spark: SparkSession,
    source_dir: str,
    offers: Mapping[str, str] = _DEFAULT_RAW_CANDIDATES,
) -> DataFrame:
    """Try writing raw tables as published tables, and list the columns that violate each schema contract.

    ``offers`` maps each published table to a candidate raw table, which is read with its files' actual schema.
    All writes go to a scratch directory.
    """
    scratch_dir = new_scratch_dir(spark, "trial")
    violations = []
    for table, source in offers.items():
        try:
            open_table(spark, scratch_dir, table).replace(
                read_raw_table(spark, source_dir, source)
            )
        except SchemaDriftError as exc:
            violations += [(table, *drift) for drift in exc.drift]
    schema = "table_name string, column_name string, issue string, expected_type string, actual_type string"
    return create_local_df(spark, violations, schema)


def compare_builds(
    spark: SparkSession, source_dir: str, earlier_run: date = date(2023, 6, 15)
) -> DataFrame:
    """Compare an earlier build of ``fct_reservations`` (a) with the current build (b), by reservation month."""
    earlier_df = Club(spark, source_dir, loaded_through=earlier_run)["fct_reservations"]
    current_df = Club(spark, source_dir)["fct_reservations"]
    return compare_tables(
        earlier_df, current_df, [truncate_to_month("reservation_date").alias("month")]
    )


def incremental_drift(
    spark: SparkSession, source_dir: str, target_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Compare each incrementally loaded fact table in a warehouse with a full rebuild, by month.

    Rows are joined on the table's key. Incremental loads ignore late-arriving rows, so drift grows until the next
    full refresh; ``refresh_due`` flags the affected months. The warehouse is not modified.
    """
    club = Club(spark, source_dir, config)
    club = club.using({"bookings": materialize(club["bookings"])})

    def compute_drift(table: str) -> DataFrame:
        key = TABLE_CONTRACTS[table].key
        month = F.expr(TABLE_CONTRACTS[table].partition_by.sql)

        def pack_rows(df: DataFrame, alias: str) -> DataFrame:
            keyed_df = df.select(
                F.struct(*key).alias("key"),
                month.alias("month"),
                F.struct("*").alias(alias),
            )
            return keyed_df.filter("month IS NOT NULL")

        stored_df = pack_rows(
            read_table(spark, get_table_path(target_dir, table)), "stored"
        )
        by_month = stored_df.join(
            pack_rows(club[table], "rebuilt"), ["key", "month"], "full"
        ).groupBy("month")
        counts_df = by_month.agg(
            *(
                F.expr(f"count_if({cond}) AS {name}")
                for name, cond in _DRIFT_COUNT_CONDITIONS.items()
            )
        )
        refresh_due_expr = "changed_rows + missing_rows + extra_rows > 0 AS refresh_due"
        return counts_df.selectExpr(f"'{table}' AS table_name", "*", refresh_due_expr)

    return union_by_name(map(compute_drift, INCREMENTAL_LOADERS))
