"""Streaming jobs for invoices and shop sales."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotflow.functions.numbers import sum_money
from slotflow.operators.dedup import dedup_stable
from slotflow.operators.frames import union_by_name
from slotflow.operators.incremental import load_delete_insert
from slotflow.plans.activities import INVOICE_HEADER, with_product
from slotflow.plans.club import Club
from slotflow.plans.schemas import TABLE_CONTRACTS
from slotflow.plans.staging import stage_invoice_lines
from slotflow.sources.folders import materialize, resolve_output_dir
from slotflow.sources.tables import Partitioning, StoredTable, by_day, read_table
from slotflow.streaming.inbox import BatchTags, Inbox, backfill

_LINE_ITEMS_TABLE = "fct_invoice_line_items"

_SHOP_REVENUE_SCHEMA = (
    "week_start date, product_category string, sale_count bigint, revenue decimal(20,2)"
)
_BY_YEAR = Partitioning("year", "year(week_start)")


def start_invoice_lines(inbox: Inbox, target_dir: str) -> StreamingQuery:
    """Maintain ``fct_invoice_line_items``, whether a line item or its invoice arrives first.

    A stream-stream outer join requires a watermark, beyond which late invoices no longer match. Instead, each line is
    written on arrival, partitioned by load date, and an inner join without a watermark matches it to its invoice by
    key. When an invoice arrives in a later batch, only the partitions containing its lines are rewritten.
    """
    lines_df = stage_invoice_lines(
        inbox.stream("invoice_line_items").withColumn("day", F.to_date("loaded_at"))
    )
    matched_df = lines_df.join(
        inbox.stream("invoices").select("invoice_id", *INVOICE_HEADER), "invoice_id"
    )

    def upsert_batch(batch_df: DataFrame, tags: BatchTags) -> None:
        table = StoredTable(
            inbox.spark,
            f"{target_dir}/{_LINE_ITEMS_TABLE}",
            TABLE_CONTRACTS[_LINE_ITEMS_TABLE].columns,
            by_day("loaded_at"),
            tags,
        )
        if not table.is_current:
            deduped_df = dedup_stable(batch_df, ["line_item_id"], [F.desc("is_match")])
            late_matches_df = batch_df.filter("is_match").join(
                batch_df.filter("NOT is_match"), "line_item_id", "left_anti"
            )
            load_delete_insert(
                table,
                deduped_df.select(*table.read([]).columns, "day"),
                ["line_item_id"],
                restated=late_matches_df,
            )

    events_df = union_by_name(
        [
            matched_df.selectExpr("*", "true AS is_match"),
            lines_df.selectExpr("*", "false AS is_match"),
        ]
    )
    return inbox.start(
        events_df,
        upsert_batch,
        f"{target_dir}/checkpoints/{_LINE_ITEMS_TABLE}",
        tables=[f"{target_dir}/{_LINE_ITEMS_TABLE}"],
    )


def stream_invoice_lines(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Stream invoices and line items, and return the line items enriched with invoice date and member."""
    club = Club(spark, source_dir)
    target_dir = resolve_output_dir(spark, target_dir)
    backfill(
        start_invoice_lines,
        {name: club[name] for name in ("invoice_line_items", "invoices")},
        target_dir,
    )
    return read_table(spark, f"{target_dir}/{_LINE_ITEMS_TABLE}")


def start_shop_revenue(
    inbox: Inbox, target_dir: str, products: DataFrame
) -> StreamingQuery:
    """Upsert revenue per week and category into ``shop_revenue``. ``products`` must have one row per product.

    State is only one row per week and category, so it can be retained indefinitely for late-arriving sales.
    """

    def upsert_batch(batch_df: DataFrame, _: BatchTags) -> None:
        table = StoredTable(
            inbox.spark, f"{target_dir}/shop_revenue", _SHOP_REVENUE_SCHEMA, _BY_YEAR
        )
        load_delete_insert(table, batch_df, ["week_start", "product_category"])

    sales_df = with_product(
        inbox.stream("sales_transactions").filter("transaction_date IS NOT NULL"),
        products,
    )
    totals_df = sales_df.groupBy(
        F.trunc("transaction_date", "week").alias("week_start"), "product_category"
    ).agg(F.count("*").alias("sale_count"), sum_money("total_amount").alias("revenue"))
    table_paths = [f"{target_dir}/shop_revenue"]
    return inbox.start(
        totals_df,
        upsert_batch,
        f"{target_dir}/checkpoints/shop_revenue",
        output_mode="update",
        tables=table_paths,
    )


def stream_shop_revenue(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Stream shop sales into weekly revenue per product category and return the table."""
    club = Club(spark, source_dir)
    target_dir = resolve_output_dir(spark, target_dir)
    start_query = partial(
        start_shop_revenue, products=materialize(club["dim_products"])
    )
    backfill(
        start_query, {"sales_transactions": club["sales_transactions"]}, target_dir
    )
    return read_table(spark, f"{target_dir}/shop_revenue")
